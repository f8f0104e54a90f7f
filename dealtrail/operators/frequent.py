"""Detection of frequent values (heavy hitters) in a column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit

from dealtrail.functions.numbers import row_count
from dealtrail.operators.joins import null_safe_join


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return each `key_value` that occurs in column `key_name` in at least `share` of the rows.

    Null counts as a value. A fixed-size frequent-items sketch finds candidates with no false
    negatives. A second scan counts only those exactly, so the long tail is never shuffled.
    """
    key = ["key_name", "key_value"]
    total_rows = df.count()
    # The sketch holds at most 2 / share values per column, which bounds the broadcast size.
    sketch_df = df.freqItems(list(columns), share / 2).toDF(*columns)
    candidates_df = sketch_df.unpivot([], list(columns), "key_name", "items").select(
        "key_name", explode("items").alias("key_value")
    )
    values_df = df.unpivot([], list(columns), *key)
    return (
        null_safe_join(values_df, broadcast(candidates_df), key, "left_semi")
        .groupBy(*key)
        .agg(
            row_count().alias("rows"),
            lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .where(col("rows") / col("total_rows") >= share)
    )
