"""End-to-end refresh queries, from the topic to validated gold tables."""

from contextlib import suppress
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from dealtrail.functions.constants import map_lookup
from dealtrail.functions.numbers import MONEY_TYPE
from dealtrail.jobs.concurrency import run_concurrently
from dealtrail.jobs.gold import compute_control_totals
from dealtrail.jobs.handover import CatalogTables, describe_table, publish_to_catalog
from dealtrail.jobs.incremental_refresh import IncrementalRefresh
from dealtrail.jobs.ingest import backfill, ingest
from dealtrail.jobs.refresh import RefreshResult, refresh, repair_history
from dealtrail.jobs.silver import SilverGateError
from dealtrail.operators.joins import union_by_name
from dealtrail.operators.skew import salted_join
from dealtrail.plans.wire import bronze_rows
from dealtrail.queries import AS_OF
from dealtrail.schemas import BRONZE_SCHEMA
from dealtrail.sources import inputs
from dealtrail.sources.frames import create_empty_df, stream_files
from dealtrail.sources.scratch import create_scratch_dir
from dealtrail.sources.topics import FileTopic
from dealtrail.sources.warehouse import Warehouse
from dealtrail.tables import (
    GOLD_MODELS,
    LAYERS,
    REFRESHED_TABLES,
    SILVER,
    SNAPSHOT,
    TRANSITIONS,
    gold,
)

# Last date covered by the previously ingested rows. The topic holds the records after this date.
INGESTED_THROUGH = date(2024, 3, 31)

_REFRESH_REPORT_SCHEMA = """
    model_name string, column_name string, rule_name string, failures bigint, passed boolean,
    model_rows bigint, bronze_rows bigint, silver_rows bigint, snapshot_rows bigint
"""
_MERGE_TOTALS_SCHEMA = (
    f"measure_total {MONEY_TYPE}, hours_total bigint, snapshot_total {MONEY_TYPE}"
)
_CATALOG_REPORT_SCHEMA = """
    model_name string, column_name string, data_type string, table_format string,
    row_count bigint, null_count bigint
"""


def hourly_refresh(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run one refresh on top of backfilled bronze and return check results with table row counts.

    The result is empty if silver fails the quality gate, because gold is not built in that case.
    """
    warehouse = Warehouse.temporary(spark)
    backfill(inputs.read_raw_events(spark, data_dir), warehouse)
    result = refresh(inputs.topic(spark, data_dir), warehouse, as_of)
    if result.quality is None:
        return create_empty_df(spark, _REFRESH_REPORT_SCHEMA)
    row_counts = run_concurrently(
        spark, lambda model: warehouse.read(gold(model)).count(), GOLD_MODELS
    )
    return _build_report_with_counts(result, row_counts)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic in three incremental runs and return each run's check results and totals.

    The first run reads the odd-numbered partitions up to mid-April, the second reads the remaining
    records, and the third has no new records.
    """
    topic = FileTopic.temporary(spark)
    warehouse = Warehouse.temporary(spark)
    job = IncrementalRefresh(warehouse)
    backfill(inputs.read_raw_events(spark, data_dir), warehouse)
    job.run(topic, INGESTED_THROUGH)

    is_odd_partition = F.col("record_partition").bitwiseAND(1) == 1
    is_first_run = is_odd_partition & (
        F.col("record_timestamp") < datetime(2024, 4, 15, tzinfo=UTC)
    )
    runs = [(is_first_run, date(2024, 4, 14)), (~is_first_run, AS_OF), (None, AS_OF)]
    results, totals_dfs = {}, []
    for run_number, (record_filter, as_of) in enumerate(runs, start=1):
        if record_filter is not None:
            topic.write(inputs.topic(spark, data_dir).records().where(record_filter))
        result = job.run(topic, as_of)
        if result.quality:
            results[run_number] = result
            totals_dfs.append(
                _compute_merge_totals(job).withColumn("run_number", lit(run_number))
            )

    # Each run's totals are pinned to the immutable files that were live after that run. Collecting
    # them in one job lets Spark reuse a table scan across runs in which the table did not change.
    totals_rows = union_by_name(totals_dfs).collect() if totals_dfs else []
    reports = [
        create_empty_df(
            spark, f"run_number int, {_REFRESH_REPORT_SCHEMA}, {_MERGE_TOTALS_SCHEMA}"
        )
    ]
    for run_number, result in results.items():
        totals_by_model = {
            row.model_name: row for row in totals_rows if row.run_number == run_number
        }
        reports.append(
            _build_merge_report(result, totals_by_model).withColumn(
                "run_number", lit(run_number)
            )
        )
    return union_by_name(reports)


def catalog_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nine tables to the catalog over two refreshes and describe them through SQL."""
    root = create_scratch_dir(spark)
    topic = FileTopic.temporary(spark)
    schemas = {layer: f"{root.name}_{layer}" for layer in LAYERS}
    tables = CatalogTables(spark, root, schemas, "parquet")
    backfill_stream = stream_files(
        inputs.get_table_path(spark, data_dir, "raw_deal_events"), BRONZE_SCHEMA
    )
    bronze_stream = backfill_stream.unionByName(bronze_rows(topic.stream()))
    with suppress(SilverGateError):
        publish_to_catalog(bronze_stream, tables, INGESTED_THROUGH)
    topic.write(inputs.topic(spark, data_dir).records())
    with suppress(SilverGateError):
        publish_to_catalog(bronze_stream, tables, AS_OF)
    if not tables.has(SILVER):
        return create_empty_df(spark, _CATALOG_REPORT_SCHEMA)
    return union_by_name(
        describe_table(spark, tables.sql_name(table)).select(
            lit(model).alias("model_name"), "*"
        )
        for model, table in REFRESHED_TABLES.items()
    )


def late_event_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build deal history, rebuild it with late-arriving records and flag unchanged versions."""
    warehouse = Warehouse.temporary(spark)
    initial_df = repair_history(
        backfill(inputs.read_raw_events(spark, data_dir), warehouse), warehouse
    )
    rebuilt_df = repair_history(
        ingest(inputs.topic(spark, data_dir), warehouse), warehouse
    )
    version = struct(*rebuilt_df.columns).alias("version")
    initial_versions_df = (
        initial_df.select(version).distinct().withColumn("is_unchanged", lit(True))
    )
    flagged_df = salted_join(
        rebuilt_df.select(version),
        initial_versions_df,
        ["version"],
        "left",
        nulls_match=False,
    )
    return flagged_df.select("version.*", "is_unchanged").fillna(False, "is_unchanged")


def _build_report_with_counts(
    result: RefreshResult, row_counts: dict[str, int]
) -> DataFrame:
    count_columns = {
        "model_rows": map_lookup("model_name", row_counts),
        "bronze_rows": lit(result.gate.bronze_rows),
        "silver_rows": lit(result.gate.silver_rows),
        "snapshot_rows": lit(row_counts[SNAPSHOT]),
    }
    return result.quality.report.withColumns(
        {name: col.cast("bigint") for name, col in count_columns.items()}
    )


def _compute_merge_totals(job: IncrementalRefresh) -> DataFrame:
    models = {model: job.read(model) for model in GOLD_MODELS}
    hours_total = F.sum("hours_in_stage").alias("hours_total")
    # The report omits the distinct key count, which would require shuffling the snapshot's IDs.
    return compute_control_totals(models, {TRANSITIONS: [hours_total]}).drop(
        "distinct_keys"
    )


def _build_merge_report(
    result: RefreshResult, totals_by_model: dict[str, Row]
) -> DataFrame:
    row_counts = {model: row.row_count for model, row in totals_by_model.items()}
    measure_totals = {
        model: row.measure_total for model, row in totals_by_model.items()
    }
    return _build_report_with_counts(result, row_counts).withColumns(
        {
            "measure_total": map_lookup("model_name", measure_totals).cast(MONEY_TYPE),
            "hours_total": lit(totals_by_model[TRANSITIONS].hours_total).cast("bigint"),
            "snapshot_total": lit(measure_totals[SNAPSHOT]).cast(MONEY_TYPE),
        }
    )
