"""End-to-end tests from outbox to dashboard on four sample deals, with hand-calculated results."""

from datetime import date

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import explode, lit

from dealtrail import tables
from dealtrail.jobs import serving
from dealtrail.jobs.publish import publish
from dealtrail.jobs.refresh import refresh, refresh_from_bronze
from dealtrail.plans import dashboard, quality
from dealtrail.sources.frames import create_literal_df
from dealtrail.sources.lease import ConcurrentRunError, exclusive_run
from dealtrail.sources.paths import SharedPath
from dealtrail.sources.topics import FileTopic
from dealtrail.sources.warehouse import Warehouse
from dealtrail.tables import DIMENSION, FORECAST, FUNNEL, REPS, TRANSITIONS, VELOCITY
from tests.builders import bronze, event, collect_sorted_rows, table
from tests.comparison import assert_same_rows

AS_OF = date(2024, 3, 7)

# (event ID, hours since March 1, stage change, owner, amount). The ID's letter is the deal ID.
DEAL_EVENTS = [
    ("a1", 0, "Enquiry", "ana", 1000),
    ("a2", 10.5, "Enquiry>Quoted", "ana", 1000),
    ("a3", 106.5, "=Quoted", "ana", 1200),
    ("a4", 106.5, "Quoted>Won", "ana", 1200),
    ("a5", 130.5, "Won>Invoiced", "ana", 1200),
    ("b1", 24, "Enquiry", "ana", 2000),
    ("b2", 36, "=Enquiry", "ben", 2000),
    ("b3", 48, "Enquiry>Lost", "ben", 2000),
    ("c1", 0, "Enquiry", "ben", 3000),
    ("c2", 12, "Enquiry>Quoted", "ben", 3000),
    ("c3", 84, "Quoted>Enquiry", "ben", 3000),
    ("c4", 96, "=Enquiry", "ben", 3000),
    ("c5", 102, "Enquiry>Quoted", "ben", 3000),
    ("d1", 120, "Enquiry", "cy", 500),
    ("a2", 10.5, "Enquiry>Quoted", "ana", 9999),
]


@pytest.fixture(scope="module")
def topic(spark):
    outbox_events = [
        event(
            event_id[0],
            hours,
            change,
            outbox_id=i,
            event_id=event_id,
            owner=owner,
            deal_value_rm=amount,
        )
        for i, (event_id, hours, change, owner, amount) in enumerate(DEAL_EVENTS)
    ]
    topic = FileTopic.temporary(spark)
    publish(spark.createDataFrame(table("crm_outbox", outbox_events)), topic)
    return topic


@pytest.fixture(scope="module")
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture(scope="module")
def result(topic, warehouse):
    return refresh(topic, warehouse, AS_OF)


@pytest.fixture(scope="module")
def gold(spark, warehouse, result):
    return {
        name: spark.table(f"{warehouse.name}_gold.{name}")
        for name in tables.GOLD_MODELS
    }


def test_refresh_deduplicates_events_and_passes_all_checks(result):
    assert result.succeeded
    assert (result.gate.bronze_rows, result.gate.silver_rows) == (15, 14)
    assert result.quality.report.where("passed").count() == 29


def test_history_tables_match_expected_values(gold):
    assert collect_sorted_rows(gold[DIMENSION].groupBy("is_current").count()) == [
        (False, 9),
        (True, 4),
    ]
    transitions = collect_sorted_rows(
        gold[TRANSITIONS], "deal_id", "transitioned_at", "hours_in_stage"
    )
    assert [hours for *_, hours in transitions] == [10, 96, 24, 24, 12, 72, 18]
    snapshot_counts_df = gold[tables.SNAPSHOT].groupBy("deal_id").count()
    assert collect_sorted_rows(snapshot_counts_df) == [
        ("a", 7),
        ("b", 6),
        ("c", 7),
        ("d", 2),
    ]


def test_marts_match_expected_values(gold):
    assert collect_sorted_rows(gold[FUNNEL]) == [
        ("Enquiry", 1, 4, 2, 50),
        ("Invoiced", 4, 1, None, None),
        ("Quoted", 2, 2, 1, 50),
        ("Won", 3, 1, 1, 100),
    ]
    assert collect_sorted_rows(gold[VELOCITY]) == [
        ("Enquiry", 1, 3, 0.67, 0.63, 0.42, 1.0, False),
        ("Quoted", 2, 2, 3.5, 3.5, 3.0, 4.0, True),
        ("Won", 3, 1, 1.0, 1.0, 1.0, 1.0, False),
    ]
    assert collect_sorted_rows(gold[REPS]) == [
        ("ana", 1, 1, 100, 1200, 1200, 0, 0, 1200),
        ("ben", 2, 0, 0, 5000, 0, 2000, 3000, 0),
        ("cy", 1, 0, 0, 500, 0, 0, 500, 0),
    ]
    assert collect_sorted_rows(
        gold[FORECAST], "deal_stage", "total_value", "weighted_value"
    ) == [
        ("Enquiry", 500, 50),
        ("Invoiced", 1200, 1200),
        ("Quoted", 3000, 900),
    ]


def test_dashboard_metrics_match_expected_values(gold):
    kpis_df = dashboard.compute_headline_kpis(gold[REPS], gold[FORECAST])
    assert collect_sorted_rows(kpis_df) == [(4, 1, 25, 2150, 950, 3500)]
    callouts_df = dashboard.compute_callouts(*(gold[mart] for mart in tables.MARTS))
    assert collect_sorted_rows(callouts_df) == [("Enquiry", 50, 1, 3, 4)]
    ranking = collect_sorted_rows(
        dashboard.build_leaderboard(gold[REPS]), "sort_position", "rep"
    )
    assert ranking == [(1, "ana"), (2, "ben"), (3, "cy")]


def test_all_quality_checks_fail_on_invalid_data(gold):
    def with_invalid_rows(model: str, *overrides: dict):
        df = gold[model]
        for override in (dict.fromkeys(df.columns), {}, *overrides):
            invalid_df = gold[model].withColumns(
                {name: lit(value) for name, value in override.items()}
            )
            df = df.union(invalid_df)
        return df

    invalid_models = {
        DIMENSION: with_invalid_rows(
            DIMENSION, {"deal_stage": "Lost"}, {"deal_stage": "", "deal_value": 0}
        ),
        TRANSITIONS: with_invalid_rows(
            TRANSITIONS, {"deal_id": "z", "from_stage": "Lost", "to_stage": "won"}
        ),
        FUNNEL: with_invalid_rows(FUNNEL, {"stage": "Lost", "next_stage_entered": 9}),
        VELOCITY: with_invalid_rows(VELOCITY, {"stage": "Lost"}),
        REPS: with_invalid_rows(REPS, {"total_value": 1}),
        FORECAST: with_invalid_rows(FORECAST),
    }
    assert collect_sorted_rows(
        quality.build_quality_report(invalid_models).groupBy("passed").count()
    ) == [(False, 29)]


def test_failed_quality_gate_leaves_gold_tables_unchanged(spark, warehouse, gold):
    def list_gold_files():
        return [warehouse.read(tables.gold(model)).inputFiles() for model in gold]

    files_before = list_gold_files()
    failed_result = refresh_from_bronze(bronze(spark), warehouse, AS_OF)
    assert (failed_result.succeeded, failed_result.failures, failed_result.quality) == (
        False,
        ["empty"],
        None,
    )
    assert list_gold_files() == files_before


def test_concurrent_refresh_is_rejected(topic, warehouse):
    with exclusive_run(warehouse.root), pytest.raises(ConcurrentRunError):
        refresh(topic, warehouse, AS_OF)


def test_exported_marts_match_live_marts(spark, warehouse, gold, tmp_path):
    export = serving.ExportedMarts(SharedPath(spark, tmp_path / "new" / "export"))
    serving.export_marts(gold, export)
    sizes = serving.export_marts(gold, export)
    assert [size.rows for size in sizes.values()] == [4, 3, 3, 3]
    assert all(size.size_bytes > 0 for size in sizes.values())

    live = serving.LiveMarts(warehouse)
    for mart in tables.MARTS:
        assert_same_rows(serving.load_mart(export, mart), serving.load_mart(live, mart))
    funnel_rows = serving.load_mart(export, FUNNEL).collect()
    assert [row.stage for row in funnel_rows] == [
        "Enquiry",
        "Quoted",
        "Won",
        "Invoiced",
    ]
    reps_pdf = pd.read_parquet(export.dataset(REPS).uri.removeprefix("file:"))
    assert reps_pdf["won_value"].dtype == float


def test_load_mart_rejects_unknown_stage_or_missing_column(gold, folder):
    export = serving.ExportedMarts(folder)
    export.replace(FORECAST, gold[FORECAST].replace("Quoted", "On Hold"))
    export.replace(REPS, gold[REPS].drop("win_rate"))
    with pytest.raises(serving.UnknownStageError, match="On Hold"):
        serving.load_mart(export, FORECAST)
    with pytest.raises(AnalysisException, match="win_rate"):
        serving.load_mart(export, REPS)


def test_pandas_and_spark_read_only_latest_export_from_fixed_path(
    spark, gold, tmp_path
):
    export = serving.ExportedMarts(SharedPath(spark, tmp_path))
    path = tmp_path / "gold_conversion_funnel.parquet"
    for stages in (["Enquiry", "Quoted", "Won"], ["Invoiced"], []):
        funnel_df = gold[FUNNEL].where(gold[FUNNEL].stage.isin(stages))
        serving.export_marts({**gold, FUNNEL: funnel_df}, export)
        assert sorted(pd.read_parquet(path)["stage"]) == stages
        assert (
            sorted(row.stage for row in spark.read.parquet(str(path)).collect())
            == stages
        )
    assert sorted(file.name for file in tmp_path.glob("[!.]*")) == sorted(
        serving.EXPORT_FILES.values()
    )


def test_unknown_stage_error_lists_all_unknown_stages(spark, gold, folder):
    export = serving.ExportedMarts(folder)
    stages = [f"Odd {number:03}" for number in range(150)]
    export.replace(
        FUNNEL, gold[FUNNEL].limit(1).withColumn("stage", explode(lit(stages)))
    )
    with pytest.raises(serving.UnknownStageError) as exc_info:
        serving.load_mart(export, FUNNEL)
    assert (exc_info.value.count, collect_sorted_rows(exc_info.value.stages)) == (
        150,
        list(zip(stages)),
    )
    assert all(stage in str(exc_info.value) for stage in stages)


def test_finds_duplicate_keys_in_all_five_gold_tables(spark):
    keys_by_model = {
        DIMENSION: ("deal_surrogate_key", ["k1", "k1", "k2"]),
        FUNNEL: ("stage", ["Won", "Won", "won"]),
        VELOCITY: ("stage", ["Quoted", "Quoted", "Quoted"]),
        REPS: ("deal_owner", ["ana", "ana", None, None]),
        FORECAST: ("deal_stage", ["Enquiry", "Enquiry", "Won", "Won"]),
    }
    models = {
        model: create_literal_df(spark, zip(values), f"{column} string")
        for model, (column, values) in keys_by_model.items()
    }
    assert collect_sorted_rows(quality.find_duplicate_keys(models)) == [
        ("conversion_funnel", "stage", "Won", 2),
        ("dim_deals", "deal_surrogate_key", "k1", 2),
        ("rep_performance", "deal_owner", "ana", 2),
        ("revenue_forecast", "deal_stage", "Enquiry", 2),
        ("revenue_forecast", "deal_stage", "Won", 2),
        ("stage_velocity", "stage", "Quoted", 3),
    ]
