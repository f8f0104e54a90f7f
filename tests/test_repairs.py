"""Tests for quarantine replay, drift audits and publishing tables to the catalog."""

from datetime import UTC, date, datetime
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriterV2

from dealtrail.jobs.gold import audit_drift, build_gold
from dealtrail.jobs.handover import CatalogTables
from dealtrail.jobs.silver import replay_quarantine, split_quarantine
from dealtrail.operators.drift import find_drifted_keys
from dealtrail.plans.feed_audit import detect_payload_schema_drift
from dealtrail.queries.definitions import expand_includes, load_sql
from dealtrail.queries.refresh import catalog_handover
from dealtrail.sources.frames import create_literal_df
from dealtrail.sources.scratch import materialize
from dealtrail.tables import GOLD_MODELS, QUARANTINE, SNAPSHOT, VALID_EVENTS
from tests.builders import bronze, event, payload, collect_sorted_rows, staged
from tests.comparison import run_sql, measure_io


def test_quarantine_replay_releases_repaired_rows_exactly_once_after_crash(
    spark, warehouse
):
    overrides_by_event_id = {
        "sound": {},
        "amount": {"deal_value_rm": "RM 12,500.00"},
        "both": {"deal_value_rm": "RM 950.10", "timestamp": "1709251200123"},
        "half": {"timestamp": 1709251200123, "new_stage": None},
        "huge": {"deal_value_rm": "RM 100,000,000.00"},
        "loose": {"deal_value_rm": "RM 1250.00", "timestamp": 1709251200},
        "trailing": {"deal_value_rm": "RM 1.00\n"},
    }
    payloads = [
        payload(event_id=event_id, **fields)
        for event_id, fields in overrides_by_event_id.items()
    ]
    split_quarantine(
        bronze(spark, *payloads, '{"deal_value_rm": "RM 1.00", '), warehouse
    )
    with mock.patch.object(warehouse, "replace", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            replay_quarantine(warehouse)
    repaired_df = replay_quarantine(warehouse).where("is_repaired")
    assert collect_sorted_rows(repaired_df, "event_id", "reasons") == [
        ("amount", []),
        ("both", []),
        ("half", ["missing_stage"]),
    ]

    loads_before = [warehouse.last_load(table) for table in (VALID_EVENTS, QUARANTINE)]
    assert replay_quarantine(warehouse).count() == 5
    assert [
        warehouse.last_load(table) for table in (VALID_EVENTS, QUARANTINE)
    ] == loads_before
    midnight = datetime(2024, 3, 1, tzinfo=UTC)
    columns = ("event_id", "deal_value_rm", "event_timestamp", "_quality_flags")
    assert collect_sorted_rows(warehouse.read(VALID_EVENTS), *columns) == [
        ("amount", 12_500, midnight, []),
        ("both", Decimal("950.10"), midnight.replace(microsecond=123_000), []),
        ("sound", 100, midnight, []),
    ]


def test_drift_counts_duplicates_and_detects_null_moving_between_columns(spark):
    def make_df(*rows):
        return create_literal_df(spark, rows, "k string, a int, b int")

    unchanged_rows = [("same", None, 1), ("same", None, 1)]
    stored_df = make_df(
        *unchanged_rows, ("moved", 1, None), (None, 1, 1), (None, 1, 1), ("gone", 1, 1)
    )
    rebuilt_df = make_df(
        *unchanged_rows, ("moved", None, 1), (None, 1, 1), ("new", 1, 1)
    )
    assert collect_sorted_rows(find_drifted_keys(stored_df, rebuilt_df, "k")) == [
        (None, 2, 1, 0, 1),
        ("gone", 1, 0, 0, 1),
        ("moved", 1, 1, 1, 1),
        ("new", 0, 1, 1, 0),
    ]


@pytest.mark.parametrize(
    "likely", [[], ["same", "", "", "unknown"], [None, "", "gone", "new"]]
)
def test_drift_result_is_independent_of_candidate_keys(spark, likely):
    def make_df(*rows):
        return create_literal_df(spark, rows, "k string, a int, b int")

    unchanged_rows = [("same", None, None), ("same", None, None)]
    stored_df = make_df(
        *unchanged_rows, ("", 1, None), (None, 1, 1), (None, 1, 1), ("gone", None, None)
    )
    rebuilt_df = make_df(*unchanged_rows, ("", None, 1), (None, 1, 1), ("new", 1, 1))
    candidate_keys = create_literal_df(spark, zip(likely), "row_key string")
    expected = [
        (None, 2, 1, 0, 1),
        ("", 1, 1, 1, 1),
        ("gone", 1, 0, 0, 1),
        ("new", 0, 1, 1, 0),
    ]
    assert (
        collect_sorted_rows(
            find_drifted_keys(stored_df, rebuilt_df, "k", candidate_keys)
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            find_drifted_keys(stored_df, rebuilt_df, "k", checksums=False)
        )
        == expected
    )
    assert find_drifted_keys(make_df(), make_df(), "k", candidate_keys).isEmpty()


def test_audit_scans_snapshot_once_when_it_drifted_with_dimension(spark, warehouse):
    num_deals = 50
    num_days = 306
    as_of = date(2024, 12, 31)
    creation_events = [event(f"deal {i}", 0, "Enquiry") for i in range(num_deals)]
    build_gold(staged(spark, *creation_events), warehouse, as_of)
    events = staged(spark, *creation_events, event("deal 0", 24, "Enquiry>Quoted"))
    drift_rows = []

    def run_audit():
        drift_rows.extend(collect_sorted_rows(audit_drift(events, warehouse, as_of)))

    assert (
        num_deals * num_days
        < measure_io(spark, run_audit).read_rows
        < 2 * num_deals * num_days
    )
    assert (
        SNAPSHOT,
        "deal 0",
        num_days,
        num_days,
        num_days - 1,
        num_days - 1,
    ) in drift_rows


@pytest.mark.usefixtures("tiny_slices", "no_broadcasts")
@pytest.mark.parametrize(("key", "scans"), [("id", 2), ("least(id, 500)", 3)])
def test_drift_without_broadcast_samples_tables_only_for_hot_keys(spark, key, scans):
    stored_df = materialize(spark.range(1000).selectExpr(f"{key} AS k", "id AS a"))
    rebuilt_df = stored_df.selectExpr("k", "least(a, 998) AS a")
    drift_rows = []

    io_metrics = measure_io(
        spark,
        lambda: drift_rows.extend(
            collect_sorted_rows(find_drifted_keys(stored_df, rebuilt_df, "k"))
        ),
    )
    assert io_metrics.read_rows // 2000 == scans
    assert [row[-2:] for row in drift_rows] == [(1, 1)]


def test_schema_drift_counts_row_once_when_path_is_both_flat_and_nested(spark):
    same_type = payload(**{"metadata.source": "web"})
    mixed_type = payload(**{"metadata.source": 7})
    profile_df = detect_payload_schema_drift(
        bronze(spark, same_type, same_type, mixed_type)
    )
    type_counts = collect_sorted_rows(
        profile_df.where("field_path = 'metadata.source'"), "json_type", "row_count"
    )
    assert type_counts == [("number", 1), ("string", 3)]


def test_catalog_tables_match_full_rebuild(spark, awkward_dir):
    landed_cte = "WITH landed AS MATERIALIZED (${bronze_schema_evolution}), "
    statements = {
        "bronze": "SELECT * EXCLUDE (_kafka_timestamp_type), 0 AS _ingested_at "
        "FROM (${bronze_schema_evolution})",
        "silver": landed_cte + "raw_deal_events AS (FROM landed) SELECT * "
        "RENAME (quality_flags AS _quality_flags), 0 AS _ingested_at FROM (${silver_rebuild})",
    } | {
        model: f"WITH staged_deal_events AS (${{refreshed_events}}) FROM ({load_sql(model)})"
        for model in GOLD_MODELS
    }
    expected = [
        (model, column, "parquet", table.num_rows, table[column].null_count)
        for model, statement in statements.items()
        for table in [run_sql(expand_includes(statement), awkward_dir)]
        for column in table.column_names
        if column != "stage_order"
    ]
    column_stats_df = catalog_handover(spark, awkward_dir)
    assert collect_sorted_rows(column_stats_df.drop("data_type")) == sorted(expected)


def test_empty_inputs_publish_nothing_to_catalog(spark, empty_dir):
    assert catalog_handover(spark, empty_dir).isEmpty()


def test_transactional_format_uses_create_or_replace(spark, folder):
    """No transactional table format is installed, so assert on the calls to Spark's writer."""
    tables = CatalogTables(spark, folder, {"gold": folder.name}, "Iceberg")
    df = create_literal_df(spark, [(date(2024, 3, 1), 1)], "day date, stage_order int")
    with (
        mock.patch.object(DataFrameWriterV2, "using") as mock_using,
        mock.patch.object(tables, "read"),
    ):
        tables.replace("gold.days", df)
    assert mock_using.mock_calls == [
        mock.call("iceberg"),
        mock.call().createOrReplace(),
    ]
