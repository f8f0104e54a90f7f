"""Detect skewed (hot) keys and distribute their rows across multiple tasks.

As in Spark's own range partitioning, sampling determines only the split points. Every row is
processed, and results do not depend on which rows were sampled.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from dealtrail.functions.constants import LOSSLESS_JSON_OPTIONS, constant_array
from dealtrail.operators.joins import null_safe_join, require_same_key_types
from dealtrail.operators.search import count_at_most
from dealtrail.operators.sizes import estimate_size_bytes, will_be_broadcast

# Minimum number of rows per slice. The session config overrides the default.
MIN_SLICE_ROWS_SETTING = "spark.dealtrail.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 65_536

# A key with more rows than this is hot, regardless of the number of shuffle partitions.
MAX_KEY_ROWS_SETTING = "spark.dealtrail.maxKeyRows"
DEFAULT_MAX_KEY_ROWS = 8_000_000

# Slices are hashed to shuffle partitions, so several per partition are needed for an even load.
SLICES_PER_PARTITION = 8

# Caps the number of split points, and therefore the data collected or broadcast for hot keys.
MAX_SLICES = 100_000

_SAMPLES_PER_SLICE = 20
_TYPICAL_ROW_BYTES = 128
_FINGERPRINT_COLUMN = "_fingerprint"
_SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class SliceBoundaries:
    """Split points that divide hot keys into slices. Each one is the first row of a slice.

    `point` is a struct of a row's key hash, key columns and ordering columns. `points` holds the
    split points as JSON strings, in ascending order. They are embedded in the plan as literals,
    so a retried task partitions its rows the same way.
    """

    point: Column
    point_type: DataType
    points: list[str]

    @property
    def is_hot(self) -> Column:
        key_hashes = {
            json.loads(split_point)[_FINGERPRINT_COLUMN] for split_point in self.points
        }
        return self.point[_FINGERPRINT_COLUMN].isin(sorted(key_hashes))

    def number_slices(self, df: DataFrame, slice_col: str) -> DataFrame:
        """Add a slice id that increments at each split point. An unsplit key has a single id."""
        return count_at_most(df, slice_col, self.point, self.points, self.point_type)

    def starts_slice(self, slice_col: str) -> Column:
        """Return whether the row is the split point that starts its slice."""
        return (
            get(constant_array(self.points, self.point_type), col(slice_col) - 1)
            == self.point
        )


@dataclass(frozen=True)
class RowCounts:
    """Precomputed row counts that let hot key detection skip a scan."""

    total: int
    of_largest_key: float = math.inf


def find_split_points(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str] = (),
    counts: RowCounts | None = None,
) -> SliceBoundaries | None:
    """Return the split points for hot keys, or None if there are no hot keys.

    A key is hot when it fills at least two slices and has more rows than either the average shuffle
    partition (which would more than double its task's work) or the limit for one task to sort.
    """
    return find_split_points_by_subset(df, key_cols, order_cols, [lit(True)], counts)[0]


def find_split_points_by_subset(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    subset_filters: Sequence[Column],
    counts: RowCounts | None = None,
) -> list[SliceBoundaries | None]:
    """Like `find_split_points`, for each filtered subset, sharing one count and one sample."""
    conf = df.sparkSession.conf
    no_splits = [None] * len(subset_filters)
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    if estimate_size_bytes(df) < min_slice_rows * _TYPICAL_ROW_BYTES:
        return no_splits
    total_rows = counts.total if counts else df.count()
    max_key_rows = int(conf.get(MAX_KEY_ROWS_SETTING, str(DEFAULT_MAX_KEY_ROWS)))
    skew_threshold = min(
        total_rows / _get_shuffle_partitions(df.sparkSession), max_key_rows
    )
    slice_rows = math.ceil(
        max(
            min_slice_rows,
            skew_threshold / SLICES_PER_PARTITION,
            total_rows / MAX_SLICES,
        )
    )
    if total_rows < 2 * slice_rows or (
        counts and counts.of_largest_key < 2 * slice_rows
    ):
        return no_splits

    point = struct(
        xxhash64(lit(0), *key_cols).alias(_FINGERPRINT_COLUMN), *key_cols, *order_cols
    )
    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    fraction = stride / slice_rows
    sample_df = (
        df.select(*key_cols, *order_cols, array(*subset_filters).alias("_subsets"))
        .sample(fraction, seed=0)
        .select(
            point.alias("point"), posexplode("_subsets").alias("subset", "is_member")
        )
        .where("is_member")
    )
    point_type = sample_df.schema["point"].dataType.toNullable()
    split_points = _select_split_points(
        sample_df, point_type, stride, min_key_size=skew_threshold * fraction
    )
    by_subset = (
        [text for subset, text in split_points if subset == i]
        for i in range(len(subset_filters))
    )
    return [
        SliceBoundaries(point, point_type, points) if points else None
        for points in by_subset
    ]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    nulls_match: bool = True,
    counts: RowCounts | None = None,
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup_df` with few rows per key.

    Salting is skipped if the lookup is small enough to broadcast. Otherwise, rows of a hot key are
    salted with their input partition id, which also distributes exact duplicates, and only that
    key's lookup rows are replicated. `df` may be scanned more than once, so it should be a stored
    table or a cheap view of one.

    With `nulls_match=False`, a lookup that was just grouped by the join keys is not reshuffled.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join cannot keep unmatched lookup rows: {how!r}")
    require_same_key_types(df, lookup_df, join_keys)

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return (
            null_safe_join(left, right, on, how)
            if nulls_match
            else left.join(right, on, how)
        )

    boundaries = (
        None
        if will_be_broadcast(lookup_df)
        else find_split_points(df, join_keys, counts=counts)
    )
    if boundaries is None:
        return join(df, lookup_df, list(join_keys))
    num_salts = when(boundaries.is_hot, len(boundaries.points) + 1).otherwise(1)
    salted_df = df.withColumn(_SALT_COLUMN, pmod(spark_partition_id(), num_salts))
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return join(salted_df, replicated_df, [*join_keys, _SALT_COLUMN]).drop(_SALT_COLUMN)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, or AQE's initial partition count if that is higher."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(initial_partitions or 0),
    )


def _select_split_points(
    sample_df: DataFrame, point_type: DataType, stride: int, min_key_size: float
) -> list[tuple[int, str]]:
    """Return evenly spaced split points for hot keys as (subset, JSON) pairs, in point order."""
    key_window = Window.partitionBy("subset", f"point.{_FINGERPRINT_COLUMN}")
    ranked_df = sample_df.select(
        "subset",
        "point",
        to_json("point", LOSSLESS_JSON_OPTIONS).alias("text"),
        row_number().over(key_window.orderBy("point")).alias("rank"),
        count("point").over(key_window).alias("size"),
    )
    # A split point must equal its row exactly, so skip values that do not round-trip through JSON,
    # such as invalid UTF-8.
    round_trips = from_json("text", point_type, LOSSLESS_JSON_OPTIONS) == col("point")
    candidates_df = ranked_df.where(
        f"size >= {min_key_size} AND rank % {stride} = 0 AND rank + {stride} <= size"
    )
    points_df = candidates_df.where(round_trips).select(
        f"point.{_FINGERPRINT_COLUMN}", "rank", "subset", "text"
    )
    return [(row.subset, row.text) for row in sorted(points_df.collect())]
