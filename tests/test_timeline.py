"""Tests that sliced windows and salted joins match their plain equivalents and mitigate skew."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from dealtrail.operators import timeline
from dealtrail.operators.joins import null_safe_join
from dealtrail.operators.skew import (
    MAX_KEY_ROWS_SETTING,
    SLICES_PER_PARTITION,
    find_split_points,
    salted_join,
)
from dealtrail.operators.timeline import Timeline
from dealtrail.session import clone_session
from dealtrail.sources.frames import create_literal_df
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("tiny_slices")

SCHEMA = "id int, key string, time int, value int"


def known(values: list) -> list:
    return [value for value in values if value is not None]


# Each measure, paired with a reference implementation for the row at index `i` of a key's `values`.
MEASURES = {
    "previous": (timeline.previous, lambda values, i: values[i - 1] if i else None),
    "following": (timeline.following, lambda values, i: [*values, None][i + 1]),
    "position": (lambda _: timeline.position(), lambda values, i: i + 1),
    "sum_before": (timeline.sum_before, lambda values, i: sum(known(values[:i]))),
    "min_before": (
        timeline.min_before,
        lambda values, i: min(known(values[:i]), default=None),
    ),
    "max_before": (
        timeline.max_before,
        lambda values, i: max(known(values[:i]), default=None),
    ),
    "total": (
        timeline.total,
        lambda values, i: sum(known(values)) if known(values) else None,
    ),
    "final": (timeline.final, lambda values, i: {"value": values[-1]}),
    "last_known": (
        timeline.last_known,
        lambda values, i: [None, *known(values[:i])][-1],
    ),
    "next_known": (
        timeline.next_known,
        lambda values, i: [*known(values[i + 1 :]), None][0],
    ),
}


def brute_force_measures(rows: list[tuple], names: list[str]) -> list[tuple]:
    results = []
    for key in {row[1] for row in rows}:
        sorted_rows = sorted(
            (row for row in rows if row[1] == key), key=lambda r: (r[2] or 0, r[0])
        )
        values = [row[3] for row in sorted_rows]
        for i, row in enumerate(sorted_rows):
            results.append((row[0], *(MEASURES[name][1](values, i) for name in names)))
    return sorted(results)


def collect_measures(sliced_timeline: Timeline, names: list[str]) -> list[tuple]:
    measures = {name: MEASURES[name][0]("value") for name in names}
    return collect_sorted_rows(sliced_timeline.measure(**measures).rows, "id", *names)


def max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    keys = ["hot"] * 8 + [None] * 4 + list("abcdefghijkl")
    times = [None, *range(1, 20)]
    values = [None, None, None, -1, 2, 5]
    return [(i, *map(rng.choice, (keys, times, values))) for i in range(300)]


@pytest.fixture
def without_runtime_help(spark):
    """Disable AQE partition coalescing and broadcast joins, which would mask the partitioning."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name in conf_overrides:
        spark.conf.unset(name)


@pytest.mark.parametrize("names", [["previous"], ["following"], list(MEASURES)])
def test_measures_across_slices_match_brute_force(spark, rows, names):
    sliced_timeline = Timeline.of(
        create_literal_df(spark, rows, SCHEMA), ["key"], ["time", "id"]
    )
    assert len(sliced_timeline.cuts.points) > 20
    assert collect_measures(sliced_timeline, names) == brute_force_measures(rows, names)


@pytest.mark.parametrize("names", [["previous"], list(MEASURES)])
def test_measures_skip_slices_emptied_by_filter(spark, rows, names):
    sliced_timeline = Timeline.of(
        create_literal_df(spark, rows, SCHEMA), ["key"], ["time", "id"]
    )
    filtered_rows = [row for row in rows if row[3] == 5]
    assert collect_measures(
        sliced_timeline.where("value = 5"), names
    ) == brute_force_measures(filtered_rows, names)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "a", "", None]),
            st.none() | st.integers(1, 3),
            st.none() | st.integers(-2, 2),
        ),
        max_size=40,
    )
)
def test_measures_match_brute_force_on_generated_input(spark, generated_rows):
    indexed_rows = [(i, *row) for i, row in enumerate(generated_rows)]
    sliced_timeline = Timeline.of(
        create_literal_df(spark, indexed_rows, SCHEMA), ["key"], ["time", "id"]
    )
    assert collect_measures(sliced_timeline, list(MEASURES)) == brute_force_measures(
        indexed_rows, list(MEASURES)
    )


def test_global_ordering_without_key_avoids_single_partition(
    spark, without_runtime_help
):
    numbered_df = (
        Timeline.of(spark.range(20_000), [], ["id"]).measure(n=timeline.position()).rows
    )
    assert numbered_df.where("n != id + 1").isEmpty()
    assert max_partition_fraction(numbered_df) < 0.3


def test_hot_key_with_all_null_times_is_spread_across_partitions(
    spark, without_runtime_help
):
    events = spark.range(30_000).selectExpr(
        "id", "if(id < 10000, -1, id) key", "int(NULL) time"
    )
    sliced_timeline = Timeline.of(events.repartition("key"), ["key"], ["time", "id"])
    hot_key_df = sliced_timeline.measure(before=timeline.previous("id")).rows.where(
        "key = -1"
    )
    assert collect_sorted_rows(hot_key_df.where("NOT before <=> id - 1"), "id") == [
        (0,)
    ]
    assert max_partition_fraction(hot_key_df) < 0.4


def test_split_points_exclude_rows_that_do_not_round_trip_through_json(spark):
    # The text is invalid UTF-8 on purpose.
    text_df = spark.range(200).selectExpr(
        "id", "concat(string(X'FF'), lpad(id, 3, '0')) AS text"
    )
    lagged_df = (
        Timeline.of(text_df, [], ["text"]).measure(before=timeline.previous("id")).rows
    )
    assert collect_sorted_rows(lagged_df.where("NOT before <=> id - 1"), "id") == [(0,)]


def test_handles_key_hash_collisions_and_sort_values_beyond_double_precision(spark):
    # Spark's hash skips nulls, so ("x", null) and (null, "x") collide.
    df = spark.range(400).selectExpr(
        "id",
        "if(id % 2 = 0, 'x', NULL) AS a",
        "if(id % 2 = 1, 'x', NULL) AS b",
        "CAST('1e25' AS decimal(30, 0)) + id AS fine",
    )
    lagged_timeline = Timeline.of(df, ["a", "b"], ["fine"]).measure(
        before=timeline.previous("id")
    )
    assert lagged_timeline.cuts
    assert collect_sorted_rows(
        lagged_timeline.rows.where("NOT before <=> id - 2"), "id"
    ) == [(0,), (1,)]


def test_split_point_count_scales_with_parallelism_not_data_size(spark):
    split_points = find_split_points(spark.range(2_000_000), [], ["id"])
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(split_points.points) == pytest.approx(
        SLICES_PER_PARTITION * num_partitions, rel=0.2
    )


def test_uniformly_distributed_keys_are_not_split(spark):
    df = spark.range(50_000).selectExpr("id", "id div 5 AS key")
    assert find_split_points(df, ["key"], ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, without_runtime_help, how):
    left_df = create_literal_df(spark, rows, SCHEMA)
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("a", 4)]
    lookup_df = create_literal_df(spark, lookup_rows, "key string, n int")
    expected_df = null_safe_join(left_df, lookup_df, ["key"], how)
    assert_same_rows(salted_join(left_df, lookup_df, ["key"], how), expected_df)


def test_salted_join_spreads_duplicate_rows_across_partitions(
    spark, without_runtime_help
):
    duplicates_df = spark.range(0, 40_000, numPartitions=32).selectExpr(
        "id div 1000000 AS key"
    )
    joined_df = salted_join(
        duplicates_df, spark.range(100).toDF("key"), ["key"], "inner"
    )
    assert joined_df.count() == 40_000
    assert max_partition_fraction(joined_df) < 0.4


@pytest.mark.parametrize(
    "setting",
    [
        {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2000"},
        {MAX_KEY_ROWS_SETTING: "1000"},
    ],
)
def test_key_smaller_than_average_shuffle_partition_can_still_be_hot(spark, setting):
    def get_split_points(session):
        df = session.range(100_000).selectExpr("id", "if(id % 10 = 0, -1, id) AS key")
        return find_split_points(df, ["key"], ["id"])

    assert get_split_points(spark) is None
    assert len(get_split_points(clone_session(spark, setting)).points) > 50


def test_salted_join_rejects_full_outer_join_and_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="unmatched"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")
    with pytest.raises(TypeError, match="bigint"):
        salted_join(
            spark.range(1), spark.range(1).selectExpr("int(id) id"), ["id"], "inner"
        )
