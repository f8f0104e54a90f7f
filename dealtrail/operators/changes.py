"""Row-level diffs between two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

DELETED_COLUMN = "_deleted"


def diff_by_key(
    before_df: DataFrame, after_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the upserts and deletes that turn `before_df` into `after_df`.

    Both inputs must have one row per key. Inserted and updated rows come from `after_df`. Rows
    whose key was removed have `_deleted` set to true.
    """
    row_struct = struct(*after_df.columns)
    old, new = col("old"), col("new")
    join_condition = [old[column].eqNullSafe(new[column]) for column in key]
    return (
        before_df.select(row_struct.alias("old"))
        .join(after_df.select(row_struct.alias("new")), join_condition, "full")
        .where(~old.eqNullSafe(new))
        .select(coalesce(new, old).alias("row"), new.isNull().alias(DELETED_COLUMN))
        .select("row.*", DELETED_COLUMN)
    )
