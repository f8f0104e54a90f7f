"""Test parsing, deduplication, quality flags and the quality gate with synthetic bad payloads."""

from decimal import Decimal

import pytest

from dealtrail.jobs.silver import (
    GateResult,
    SilverGateError,
    publish_staging_view,
    rebuild_silver,
    split_quarantine,
)
from dealtrail.plans import silver
from dealtrail.tables import SILVER, STAGING_VIEW
from tests.builders import at, bronze, payload, collect_sorted_rows

MISSING_FIELD_ISSUES = ["missing_deal_value", "missing_stage", "missing_timestamp"]


def collect_in_offset_order(df, column: str) -> list:
    return [value for _, value in collect_sorted_rows(df, "_kafka_offset", column)]


def test_sets_quality_flag_for_each_defect(spark):
    expected = {
        payload(): [],
        "{bad": ["missing_event_id", *MISSING_FIELD_ISSUES],
        "": ["malformed_json", *MISSING_FIELD_ISSUES],
        None: ["malformed_json", *MISSING_FIELD_ISSUES],
        payload(event_id=None): ["missing_event_id"],
        payload(event_id="a", deal_value_rm=None): ["missing_deal_value"],
        payload(event_id="b", deal_value_rm=1e9): ["missing_deal_value"],
        payload(event_id="c", deal_value_rm=-5): [],
        payload(event_id="d", new_stage=None): ["missing_stage"],
        payload(event_id="e", timestamp="not-a-time"): ["missing_timestamp"],
        payload(event_id="f", event_type="stage_changed", old_stage="Enquiry"): [
            "stage_unchanged"
        ],
    }
    cleaned_df = silver.clean_events(bronze(spark, *expected))
    assert collect_in_offset_order(cleaned_df, "_quality_flags") == list(
        expected.values()
    )
    assert silver.to_staging(cleaned_df, valid_only=True).count() == 2


def test_strict_rules_flag_invalid_json_as_malformed(spark):
    cleaned_df = silver.clean_events(
        bronze(spark, "{bad", "[]", "{}"), silver.STRICT_FLAG_RULES
    )
    first_flags = [
        flags[0] for flags in collect_in_offset_order(cleaned_df, "_quality_flags")
    ]
    assert first_flags == ["malformed_json", "malformed_json", "missing_event_id"]


def test_amounts_must_be_numeric_and_round_half_up_to_cents(spark):
    amounts = [1.005, -0.005, 1e2, 99999999.994, 99999999.995, "12.50", "NaN", True]
    parsed_df = silver.parse_payloads(
        bronze(spark, *(payload(deal_value_rm=n) for n in amounts))
    )
    valid_amounts = [Decimal(text) for text in ("1.01", "-0.01", "100", "99999999.99")]
    assert collect_in_offset_order(parsed_df, "deal_value_rm") == [
        *valid_amounts,
        None,
        None,
        None,
        None,
    ]


def test_invalid_field_does_not_affect_other_fields(spark):
    raw_payload = payload(
        owner=7, deal_value_rm={"event_id": "inner"}, metadata="web", Deal_Id="other"
    )
    parsed_df = silver.parse_payloads(bronze(spark, raw_payload))
    assert collect_sorted_rows(parsed_df, *silver.EVENT_COLUMNS) == [
        (
            "e1",
            "d1",
            "deal_created",
            "7",
            "roof",
            None,
            None,
            "Enquiry",
            at(0),
            None,
            None,
        )
    ]


def test_invalid_json_parses_to_all_null_fields(spark):
    valid_json = payload()
    invalid_payloads = [valid_json[:end] for end in range(1, len(valid_json))] + [
        valid_json.replace('"solar"', '"solar",')
    ]
    parsed_df = silver.parse_payloads(bronze(spark, *invalid_payloads))
    assert parsed_df.dropna("all", subset=list(silver.EVENT_COLUMNS)).isEmpty()
    assert parsed_df.where("is_malformed OR NOT is_unreadable").isEmpty()


def test_deduplication_keeps_first_arrival_and_distinct_events_without_id(spark):
    bronze_df = bronze(
        spark,
        payload(event_id=None),
        payload(event_id=None),
        payload(deal_value_rm=None),
        payload(deal_value_rm=999),
        payload(event_id="at:0:0"),
    )
    duplicated_df = bronze_df.union(bronze_df).orderBy(
        bronze_df["_kafka_offset"].desc()
    )
    assert collect_sorted_rows(silver.clean_events(duplicated_df), "_kafka_offset") == [
        (0,),
        (1,),
        (2,),
        (4,),
    ]


def test_quality_gate_reports_all_failed_checks(spark):
    bronze_df = bronze(spark, payload(), "", "")
    cleaned_df = silver.clean_events(bronze_df)
    assert GateResult.of(bronze_df, cleaned_df) == GateResult(3, 3, 0, 0, "", True)
    assert GateResult.of(bronze_df, cleaned_df.union(cleaned_df)) == GateResult(
        3, 6, -3, 1, "larger_than_bronze,duplicate_event_id", False
    )


def test_rebuild_overwrites_silver_unless_quality_gate_fails(spark, warehouse):
    rebuild_silver(bronze(spark, payload(owner="ana")), warehouse)
    publish_staging_view(warehouse)
    gate_result = rebuild_silver(
        bronze(spark, payload(owner="ben"), payload()), warehouse
    )
    assert (
        gate_result.bronze_rows,
        gate_result.silver_rows,
        gate_result.deduped_rows,
    ) == (2, 1, 1)

    with pytest.raises(SilverGateError, match="empty"):
        rebuild_silver(bronze(spark), warehouse)
    assert collect_sorted_rows(warehouse.read(SILVER), "owner") == [("ben",)]
    view_name = warehouse.sql_name(STAGING_VIEW)
    assert spark.catalog.getTable(view_name).tableType == "VIEW"
    assert collect_sorted_rows(
        spark.sql(f"SELECT deal_owner, _quality_flags FROM {view_name}")
    ) == [("ben", [])]


def test_quarantines_invalid_first_arrival_with_raw_payload(spark, warehouse):
    invalid_payload = payload(deal_id=None, new_stage=None)
    bronze_df = bronze(spark, invalid_payload, payload(), payload(event_id="e2"), "17")
    split_quarantine(bronze_df, warehouse)
    valid_df, quarantined_df = split_quarantine(bronze_df, warehouse)
    assert collect_sorted_rows(valid_df, "event_id") == [("e2",)]
    assert collect_sorted_rows(quarantined_df, "raw_payload", "reasons") == [
        ("17", ["malformed_json"]),
        (invalid_payload, ["missing_deal_id", "missing_stage"]),
    ]
