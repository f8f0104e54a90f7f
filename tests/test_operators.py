import random
import statistics
from bisect import bisect_right
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from dealtrail.operators import checks
from dealtrail.operators.changes import diff_by_key
from dealtrail.operators.components import find_connected_components
from dealtrail.operators.days import find_changed_days, fill_missing_days
from dealtrail.operators.frequent import find_frequent_values
from dealtrail.operators.quantiles import build_histogram, compute_medians
from dealtrail.operators.search import count_at_most
from dealtrail.operators.sequences import find_sequence_defects
from dealtrail.sources.frames import create_literal_df
from tests.builders import collect_sorted_rows


def march_date(day: int) -> date:
    return date(2024, 3, day)


@pytest.mark.parametrize("length", [0, 1, 2, 7, 8, 1000])
def test_binary_search_matches_bisect(spark, length):
    sorted_values = sorted(random.Random(length).choices(range(50), k=length))
    value_strings = [str(value) for value in sorted_values]
    result_df = count_at_most(
        spark.range(-1, 52), "n", col("id"), value_strings, LongType()
    )
    assert collect_sorted_rows(result_df) == [
        (probe, bisect_right(sorted_values, probe)) for probe in range(-1, 52)
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    nodes = list(range(130))
    random.Random(0).shuffle(nodes)
    chain = nodes[:60]
    star = nodes[60:120]
    cycle = nodes[120:]
    edges = list(zip(chain, chain[1:], strict=False)) + [
        (star[0], node) for node in star
    ]
    edges += 2 * list(zip(cycle, [*cycle[1:], cycle[0]], strict=True)) + [(500, 500)]
    expected = [
        (n, min(component))
        for component in (chain, star, cycle)
        for n in component
        if n != min(component)
    ]
    roots_df = find_connected_components(
        create_literal_df(spark, edges, "a int, b int")
    )
    assert collect_sorted_rows(roots_df) == sorted(expected)


@pytest.mark.usefixtures("tiny_slices")
def test_finds_sequence_defects_across_block_boundaries_and_large_gaps(spark):
    defective_sequence = [
        *range(-3, 63),
        *range(65, 200),
        *range(120, 135),
        127,
        128,
        199,
        2**62,
        2**62,
    ]
    rows = (
        [(1, n) for n in defective_sequence]
        + [(2, n) for n in range(64, 256)]
        + [(3, 0)]
    )
    defects_df = find_sequence_defects(
        create_literal_df(spark, rows, "key int, n bigint"), "key", "n"
    )
    assert collect_sorted_rows(defects_df) == [
        (1, 63, 64, "missing", 2),
        (1, 120, 134, "repeated", 17),
        (1, 199, 199, "repeated", 1),
        (1, 200, 2**62 - 1, "missing", 2**62 - 200),
        (1, 2**62, 2**62, "repeated", 1),
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_decimal_medians_are_exact(spark):
    rng = random.Random(0)
    group_sizes = {None: 400, "even": 2, "odd": 51, "single": 1}
    amounts = [Decimal(cents) / 100 for cents in range(-99, 300)]
    groups = {
        group: rng.choices(amounts, k=size) for group, size in group_sizes.items()
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    histogram_df = build_histogram(
        create_literal_df(spark, rows, "g string, v decimal(10,2)"), ["g"], "v"
    )
    expected = [(group, statistics.median(values)) for group, values in groups.items()]
    assert (
        collect_sorted_rows(compute_medians(histogram_df, ["g"], "v", "median"))
        == expected
    )


def test_finds_frequent_values_in_high_cardinality_columns(spark):
    frequent_expr = (
        "CASE WHEN id < 200 THEN 'early' WHEN id % 50 = 0 THEN NULL ELSE string(id) END"
    )
    below_threshold_expr = "if(id < 199, 'almost', string(id))"
    df = spark.range(20_000).selectExpr(
        f"{frequent_expr} AS a", f"{below_threshold_expr} AS b"
    )
    frequent_df = find_frequent_values(df, ["a", "b"], share=0.01)
    assert collect_sorted_rows(frequent_df) == [
        ("a", None, 396, 20_000),
        ("a", "early", 200, 20_000),
    ]


def test_fills_missing_days_per_group(spark):
    rows = [("a", march_date(1), 5), ("a", march_date(3), 7), ("b", march_date(4), 1)]
    daily_df = create_literal_df(spark, rows, "g string, day date, n int")
    filled_df = fill_missing_days(daily_df, "day", march_date(4), ["n"], by=["g"])
    assert collect_sorted_rows(filled_df) == sorted(
        [*rows, ("a", march_date(2), 0), ("a", march_date(4), 0)]
    )


def test_changed_days_ignore_date_range_splits_with_same_state(spark):
    def create_ranges_df(*rows):
        ranges = [
            (key, state, march_date(first), march_date(last))
            for key, state, first, last in rows
        ]
        return create_literal_df(
            spark, ranges, "k string, s string, first_day date, last_day date"
        )

    old_df = create_ranges_df(("a", "x", 1, 5), (None, None, 2, 5))
    new_df = create_ranges_df(
        ("a", "x", 1, 2), ("a", "x", 3, 6), (None, None, 3, 3), (None, "y", 4, 6)
    )
    changes_df = find_changed_days(old_df, new_df, "k", ["s"])
    assert collect_sorted_rows(changes_df) == [
        (march_date(2), 1),
        (march_date(4), 1),
        (march_date(5), 1),
        (march_date(6), 2),
    ]


def test_diff_by_key_returns_only_changed_rows(spark):
    before_df = create_literal_df(
        spark, [(None, 1), (1, None), (2, 2), (3, 3)], "k int, v int"
    )
    after_df = create_literal_df(
        spark, [(None, 9), (1, None), (2, None), (4, 4)], "k int, v int"
    )
    changes_df = diff_by_key(before_df, after_df, ["k"])
    assert collect_sorted_rows(changes_df) == [
        (None, 9, False),
        (2, None, False),
        (3, 3, True),
        (4, 4, False),
    ]


def test_failure_counts_match_failing_rows(spark):
    rows = [(None,), (None,), (0,), (1,), (1,), (1,), (5,), (9,), (9,)]
    df = create_literal_df(spark, rows, "v int")
    expected = [
        (checks.not_null("a", "v"), 2),
        (checks.unique("a", "v"), 2),
        (checks.accepted_values("a", "v", [0, 1]), 2),
        (checks.accepted_range("a", "v", lower=0, upper=5), 2),
        (checks.accepted_range("b", "v", lower=0, upper=5, inclusive=False), 4),
        (checks.accepted_range("c", "v", lower=0), 0),
    ]
    report_df = checks.count_failures(
        dict.fromkeys("abc", df), [check for check, _ in expected]
    )
    assert collect_sorted_rows(report_df) == sorted(
        (c.model, "v", c.rule, n, n == 0) for c, n in expected
    )
    assert all(check.offenders(df).count() == n for check, n in expected)


def test_find_orphan_rows_keeps_duplicates_and_ignores_null_keys(spark):
    child_df = create_literal_df(spark, [(1,), (2,), (2,), (None,)], "parent_id int")
    parent_df = create_literal_df(spark, [(1,), (1,), (None,)], "id int")
    assert collect_sorted_rows(
        checks.find_orphan_rows(child_df, "parent_id", parent_df, "id")
    ) == [(2,), (2,)]
