"""Tests for physical plan properties that determine performance at scale."""

import re
from datetime import date
from unittest import mock

import pytest

from dealtrail.jobs.gold import build_gold
from dealtrail.jobs.incremental import IncrementalDimension
from dealtrail.jobs.refresh import refresh_from_bronze
from dealtrail.operators.skew import salted_join
from dealtrail.plans import feed_audit, history, marts, owners, silver
from dealtrail.queries import quality, refresh
from dealtrail.session import clone_session
from dealtrail.sources import inputs
from dealtrail.sources.keyed_table import UpsertTable
from dealtrail.sources.scratch import create_scratch_dir
from dealtrail.tables import DIMENSION, SILVER, gold
from tests.comparison import assert_same_rows, get_physical_plan


@pytest.fixture
def events(spark, awkward_dir):
    return inputs.read_staged_events(spark, awkward_dir)


@pytest.fixture
def landed(spark, awkward_dir):
    return inputs.read_raw_events(spark, awkward_dir)


def count_plan_operators(df, operator_pattern: str) -> int:
    return len(
        re.findall(
            rf"^\(\d+\) {operator_pattern}\b", get_physical_plan(df), re.MULTILINE
        )
    )


def test_snapshot_uses_one_shuffle_one_sort_and_no_join(events):
    snapshot = history.build_daily_snapshot(
        history.build_deal_dimension(events), date(2024, 4, 30)
    )
    assert [
        count_plan_operators(snapshot, name)
        for name in ("Exchange", "Sort", r"\w*Join")
    ] == [1, 1, 0]


@pytest.mark.usefixtures("tiny_slices")
def test_transitions_with_hot_key_use_one_scan_and_one_shuffle(events):
    transitions = history.stage_transitions(events)
    assert re.search(
        r"hashpartitioning\(deal_id#\d+, _slice", get_physical_plan(transitions)
    )
    assert [
        count_plan_operators(transitions, name)
        for name in ("Scan", "Exchange", r"\w*Join")
    ] == [1, 1, 0]
    assert "PushedFilters: [In(event_type" in get_physical_plan(transitions)


def test_funnel_scan_is_pruned_to_three_columns(events):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", get_physical_plan(marts.conversion_funnel(events))
    )
    assert read_schemas == ["struct<deal_id:string,event_type:string,new_stage:string>"]


def test_marts_do_not_compute_surrogate_keys(events):
    assert "md5" not in get_physical_plan(
        marts.revenue_forecast(history.build_deal_dimension(events))
    )


def test_deduplication_and_top_n_apply_partial_limit_before_shuffle(events, landed):
    top_deals = owners.get_top_open_deals(history.build_deal_dimension(events))
    for df in (silver.clean_events(landed), top_deals):
        assert re.search(r"row_number\(\), \d, Partial", get_physical_plan(df))


def test_raw_payload_is_not_shuffled(landed):
    shuffle_input = re.search(
        r"\) Exchange\nInput .*", get_physical_plan(silver.clean_events(landed))
    )
    assert "raw_payload" not in shuffle_input[0]


def test_filter_on_parsed_fields_parses_json_once(landed):
    assert (
        get_physical_plan(feed_audit.find_record_key_mismatches(landed)).count(
            "from_json"
        )
        == 1
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_upsert_table_is_not_shuffled_after_large_upsert(spark, folder):
    table = UpsertTable(folder, "id bigint", ["id"])
    table.replace(spark.range(100_000))
    table.upsert(spark.range(75_000, 125_000))
    assert [
        count_plan_operators(table.read(), name)
        for name in (r"\w*Exchange", r"\w*Join")
    ] == [0, 1]
    assert table.read().count() == 125_000

    matched_df = table.lookup(spark.range(0, 200_000, 7))
    assert matched_df.count() == len(range(0, 125_000, 7))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", get_physical_plan(matched_df))
    assert shuffle_inputs and not any("_load" in columns for columns in shuffle_inputs)


@pytest.mark.usefixtures("no_broadcasts")
def test_merge_prunes_unchanged_deals_with_bloom_filter_before_shuffle(
    spark, awkward_dir
):
    bloom_filter_conf = {
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
    }
    session = clone_session(spark, bloom_filter_conf)
    plans = []
    events = inputs.read_staged_events(session, awkward_dir)
    dimension = IncrementalDimension(create_scratch_dir(session))
    dimension.rebuild(events)

    def join_and_capture_plan(*args):
        joined_df = salted_join(*args)
        plans.append(get_physical_plan(joined_df))
        return joined_df

    with mock.patch("dealtrail.jobs.incremental.salted_join", join_and_capture_plan):
        dimension.merge(events.limit(3), events)
    assert len(plans) == 2 and all("might_contain" in plan for plan in plans)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "query",
    [
        quality.orphan_transitions,
        quality.lost_without_transition,
        refresh.late_event_rebuild,
    ],
)
def test_join_with_distinct_keys_shuffles_each_side_once(spark, awkward_dir, query):
    assert count_plan_operators(query(spark, awkward_dir), "Exchange") == 2


def test_accepted_values_check_covers_all_stage_columns_in_two_scans(
    spark, awkward_dir
):
    assert (
        count_plan_operators(quality.check_accepted_values(spark, awkward_dir), "Scan")
        == 2
    )


@pytest.mark.usefixtures("tiny_slices")
def test_gold_build_counts_and_samples_events_once(events, warehouse):
    df_class = type(events)
    with (
        mock.patch.object(
            df_class, "count", autospec=True, side_effect=df_class.count
        ) as mock_count,
        mock.patch.object(
            df_class, "sample", autospec=True, side_effect=df_class.sample
        ) as mock_sample,
    ):
        build_gold(events, warehouse, as_of=None)
    assert (mock_count.call_count, mock_sample.call_count) == (1, 1)


@pytest.mark.usefixtures("tiny_slices")
def test_refresh_does_not_recount_silver_after_quality_gate(landed, warehouse):
    df_class = type(landed)
    with (
        mock.patch.object(
            df_class, "count", autospec=True, side_effect=df_class.count
        ) as mock_count,
        mock.patch.object(
            df_class, "sample", autospec=True, side_effect=df_class.sample
        ) as mock_sample,
    ):
        refresh_from_bronze(landed, warehouse, date(2024, 3, 9))
    assert (mock_count.call_count, mock_sample.call_count) == (0, 1)
    expected = history.build_deal_dimension(silver.to_staging(warehouse.read(SILVER)))
    assert_same_rows(warehouse.read(gold(DIMENSION)), expected)
