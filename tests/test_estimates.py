"""Test that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from dealtrail.queries import estimates
from dealtrail.queries.definitions import expand_includes
from tests.builders import collect_sorted_rows, staged
from tests.comparison import run_sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, sample_data, awkward_dir, empty_dir) -> str:
    data_dirs = {
        "sample": str(sample_data / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def run_reference_query(statement: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(expand_includes(statement), data_dir).to_pylist()
    ]


def approx_distinct_count(deal_ids: list[str]):
    return pytest.approx(len(set(deal_ids)), rel=0.05, abs=2)


def test_funnel_estimates(spark, data_dir):
    deals_by_group = defaultdict(list)
    arrivals = run_reference_query(
        "FROM (${stage_arrivals}) WHERE deal_id IS NOT NULL", data_dir
    )
    for deal_id, vertical, stage, _ in arrivals:
        deals_by_group[False, vertical, stage].append(deal_id)
        deals_by_group[True, None, stage].append(deal_id)
    estimated = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(estimates.approx_funnel(spark, data_dir))
    }
    assert estimated == {
        key: (len(deal_ids), approx_distinct_count(deal_ids))
        for key, deal_ids in deals_by_group.items()
    }


def test_active_deal_estimates(spark, data_dir):
    deals_by_day = defaultdict(list)
    for day, deal_id in run_reference_query(
        "SELECT event_date, deal_id FROM (${placeable_events})", data_dir
    ):
        deals_by_day[day].append(deal_id)

    def get_active_deals(end_date, window_days):
        return [
            deal_id
            for day in deals_by_day
            if 0 <= (end_date - day).days < window_days
            for deal_id in deals_by_day[day]
        ]

    assert collect_sorted_rows(estimates.approx_active_deals(spark, data_dir)) == [
        (
            day,
            len(deals_by_day[day]),
            *(
                approx_distinct_count(get_active_deals(day, window_days))
                for window_days in (1, 7, 30)
            ),
        )
        for day in sorted(deals_by_day)
    ]


def test_dwell_quantile_estimates(spark, data_dir):
    hours_by_group = defaultdict(list)
    visits_sql = (
        "SELECT from_stage, deal_vertical, hours_in_stage FROM (${stage_transitions})"
    )
    for stage, vertical, hours in run_reference_query(
        f"{visits_sql} ORDER BY 3", data_dir
    ):
        if hours is not None:
            hours_by_group[stage, vertical].append(hours)

    result_df = estimates.approx_dwell_quantiles(spark, data_dir)
    estimated = {row[:2]: row[2:] for row in collect_sorted_rows(result_df)}
    assert estimated.keys() == hours_by_group.keys()
    for key, (count, *quantiles) in estimated.items():
        assert count == len(hours_by_group[key]) and quantiles == sorted(quantiles)
        for fraction, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(hours_by_group[key], value) + 1,
                bisect_right(hours_by_group[key], value) + 1,
            )
            assert any(
                abs(rank - fraction * count) <= 0.005 * count + 1 for rank in ranks
            )
