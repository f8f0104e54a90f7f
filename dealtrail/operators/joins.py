"""Join and union helpers shared by the other operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    equal_null,
    pmod,
    xxhash64,
)

# Maximum number of keys to pass to `hashed_semi_join`. At this limit the hashes take 160 MB.
MAX_HASHED_KEYS = 20_000_000

# Broadcast the hashes in at most this many arrays. One row per hash takes several times the memory.
_NUM_HASH_BUCKETS = 131_072


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with null-safe equality, keeping the join key columns from the left side."""
    right_aliases = {column: f"_matched_{column}" for column in key}
    join_condition = [
        equal_null(column, alias) for column, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def hashed_semi_join(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key, including null, is in `keys_df`, without shuffling `df`.

    Only 64-bit key hashes are broadcast. There are no false negatives, but a hash collision keeps
    all rows of the colliding key, so callers must tolerate false positives.
    """
    require_same_key_types(df, keys_df, key)
    key_hash = xxhash64(*key)
    bucket = pmod(key_hash, _NUM_HASH_BUCKETS)
    buckets_df = keys_df.groupBy(bucket.alias("_slot")).agg(
        collect_set(key_hash).alias("_hashes")
    )
    join_condition = (bucket == col("_slot")) & array_contains("_hashes", key_hash)
    return df.join(broadcast(buckets_df), join_condition, "left_semi")


def require_same_key_types(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> None:
    """Raise `TypeError` if key types differ, as equal values of different types hash differently."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for name in key:
        if left_types[name] != right_types[name]:
            raise TypeError(
                f"{name} is {left_types[name]} on one side and {right_types[name]} on the other"
            )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
