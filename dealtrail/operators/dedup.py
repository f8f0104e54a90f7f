"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dealtrail.functions import ColumnOrName


def top_n_per_key(
    df: DataFrame,
    key: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key sorted by `order`, with a 1-based rank in `rank_col`.

    Spark applies the limit in each task both before and after the shuffle, so a hot key shuffles
    at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, key: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order` (`dropDuplicates` keeps any row)."""
    return top_n_per_key(df, key, order, 1, "_rank").drop("_rank")
