import hashlib
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from dealtrail.plans import dashboard, history, marts, quality
from dealtrail.sources import inputs
from tests.builders import at, event, collect_sorted_rows, staged
from tests.comparison import assert_same_rows


def test_timestamp_ties_are_broken_by_send_order(spark):
    events_df = staged(
        spark,
        event("a", 5, "=Enquiry", deal_value=120),
        event("a", 5, "Enquiry>Won", deal_value=120),
        event("a", 0, "Enquiry"),
    )
    versions_df = history.build_numbered_versions(events_df)
    versions = collect_sorted_rows(
        versions_df, "version_number", "deal_stage", "valid_to"
    )
    assert versions == [(1, "Enquiry", at(5)), (2, "Enquiry", at(5)), (3, "Won", None)]


def test_surrogate_key_hashes_deal_id_utc_timestamp_and_version_number(spark):
    events_df = staged(
        spark,
        event("é", None, "Enquiry"),
        event(
            "é", 0, "Enquiry>Won", event_timestamp=at(1).replace(microsecond=250_000)
        ),
        event(None, 0, "Enquiry"),
    )
    digest = hashlib.md5("é-2024-03-01 01:00:00.252".encode()).hexdigest()
    keys = collect_sorted_rows(
        history.build_deal_dimension(events_df), "deal_surrogate_key"
    )
    assert keys == [(None,), (None,), (digest,)]


def test_only_strict_dimension_detects_changes_to_and_from_null(spark):
    amounts = [100, None, 200]
    events_df = staged(
        spark,
        *(
            event("a", hours, "=Won", deal_value=amount)
            for hours, amount in enumerate(amounts)
        ),
    )
    assert collect_sorted_rows(
        history.build_deal_dimension(events_df), "deal_value"
    ) == [(100,)]
    strict_df = history.build_strict_deal_dimension(events_df)
    assert collect_sorted_rows(strict_df, "version_number", "deal_value") == [
        (1, 100),
        (2, None),
        (3, 200),
    ]


def test_null_timestamps_produce_multiple_current_rows_and_are_reported(spark):
    events_df = staged(
        spark, event("a", None, "Enquiry"), event("a", None, "Enquiry>Won")
    )
    dimension_df = history.build_deal_dimension(events_df)
    assert collect_sorted_rows(quality.find_current_row_violations(dimension_df)) == [
        ("a", 2, 2)
    ]
    assert collect_sorted_rows(
        marts.rep_performance(dimension_df), "total_deals", "total_value"
    ) == [(1, 200)]
    assert history.build_daily_snapshot(
        dimension_df, date(2024, 4, 1), since=date(2024, 3, 1)
    ).isEmpty()


def test_hours_in_stage_resets_only_on_creation_or_stage_change(spark):
    events_df = staged(
        spark,
        event("a", 0, "Enquiry"),
        event("a", 6, "=Enquiry", deal_owner="ben"),
        event("a", 10.5, "Enquiry>Quoted"),
        event("b", 3, "Enquiry>Lost"),
    )
    transitions_df = history.stage_transitions(events_df)
    assert collect_sorted_rows(transitions_df, "deal_id", "hours_in_stage") == [
        ("a", 10),
        ("b", None),
    ]


def test_daily_snapshot_captures_end_of_day_state(spark):
    events_df = staged(
        spark,
        event("a", 1, "Enquiry"),
        event("a", 23, "Enquiry>Quoted"),
        event("a", 48, "Quoted>Lost"),
    )
    dimension_df = history.build_deal_dimension(events_df)

    def get_daily_stages(as_of: date, since: date | None = None) -> list[str]:
        snapshot_df = history.build_daily_snapshot(dimension_df, as_of, since)
        return [
            stage
            for _, stage in collect_sorted_rows(
                snapshot_df, "snapshot_date", "deal_stage"
            )
        ]

    assert get_daily_stages(date(2024, 3, 4)) == ["Quoted", "Quoted", "Lost", "Lost"]
    assert get_daily_stages(date(2024, 3, 3), since=date(2024, 3, 2)) == [
        "Quoted",
        "Lost",
    ]
    assert get_daily_stages(date(2024, 2, 29)) == []


def test_dimension_is_independent_of_input_order_and_partitioning(spark, awkward_dir):
    events_df = inputs.read_staged_events(spark, awkward_dir)
    shuffled_df = events_df.repartition(5, "_kafka_offset").sortWithinPartitions(
        F.hash("event_id")
    )
    assert_same_rows(
        history.build_deal_dimension(shuffled_df),
        history.build_deal_dimension(events_df),
    )


def test_funnel_skips_unreached_stages_and_allows_increasing_counts(spark):
    events_df = staged(
        spark,
        event("a", 1, "Enquiry>Invoiced"),
        event("b", 1, "Enquiry>Invoiced"),
        event("c", 1, "Enquiry>Quoted"),
        event("c", 2, "Enquiry>Quoted"),
    )
    assert collect_sorted_rows(marts.conversion_funnel(events_df)) == [
        ("Enquiry", 1, 3, 1, Decimal("33.33")),
        ("Invoiced", 4, 2, None, None),
        ("Quoted", 2, 1, 2, 200),
    ]
    increases_df = quality.find_funnel_increases(events_df)
    assert collect_sorted_rows(increases_df) == [
        (False, "solar", "Quoted", 1, 2),
        (True, None, "Quoted", 1, 2),
    ]


def test_median_equal_to_threshold_is_not_a_bottleneck(spark):
    events_df = staged(
        spark,
        event("a", 0, "Enquiry"),
        event("a", 7, "Enquiry>Quoted"),
        event("a", 28, "Quoted>Won"),
    )
    transitions_df = history.stage_transitions(events_df)
    assert marts.stage_velocity(transitions_df).where("is_bottleneck").isEmpty()
    lower_threshold_df = marts.stage_velocity(transitions_df, factor=1.49)
    assert collect_sorted_rows(lower_threshold_df.where("is_bottleneck"), "stage") == [
        ("Quoted",)
    ]


def test_forecast_accepts_custom_probabilities_and_defaults_unknown_stages_to_zero(
    spark,
):
    events_df = staged(
        spark, event("a", 0, "Enquiry"), event("b", 0, "=LOST"), event("c", 0, "=Lost")
    )
    forecast_df = marts.revenue_forecast(
        history.build_deal_dimension(events_df), {"Enquiry": Decimal("0.125")}
    )
    assert collect_sorted_rows(forecast_df, "deal_stage", "weighted_value") == [
        ("Enquiry", 12.5),
        ("LOST", 0),
    ]


def test_drop_off_is_null_without_stage_transitions(spark):
    events_df = staged(spark, event("a", 0, "Enquiry"))
    dimension_df = history.build_deal_dimension(events_df)
    transitions_df = history.stage_transitions(events_df)
    mart_dfs = marts.all_marts(events_df, dimension_df, transitions_df)
    assert collect_sorted_rows(dashboard.compute_callouts(*mart_dfs.values())) == [
        (None, None, 0, 1, 1)
    ]
