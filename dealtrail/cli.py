"""Run the jobs from a scheduler or a shell. The exit status is 0 only if the job succeeded."""

import argparse
import importlib
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from dealtrail import schemas
from dealtrail.jobs import serving
from dealtrail.jobs.gold import audit_drift, build_gold, check_gold
from dealtrail.jobs.handover import CatalogTables, publish_to_catalog
from dealtrail.jobs.incremental_refresh import IncrementalRefresh
from dealtrail.jobs.ingest import backfill, ingest, summarize_bronze
from dealtrail.jobs.publish import DeliveryError, publish
from dealtrail.jobs.refresh import refresh
from dealtrail.jobs.retention import find_expired_paths
from dealtrail.jobs.silver import (
    SilverGateError,
    publish_staging_view,
    rebuild_silver,
    replay_quarantine,
    split_quarantine,
)
from dealtrail.plans.silver import to_staging
from dealtrail.plans.wire import bronze_rows
from dealtrail.session import LARGE_STATE_SETTINGS, build_session
from dealtrail.sources.frames import read_validated, stream_files
from dealtrail.sources.lease import ConcurrentRunError, exclusive_run
from dealtrail.sources.paths import SharedPath
from dealtrail.sources.scratch import materialize
from dealtrail.sources.topics import FileTopic, KafkaTopic, Topic
from dealtrail.sources.warehouse import MissingTableError, Warehouse
from dealtrail.streaming.cleaning import StreamingSilver, QualityMonitor
from dealtrail.streaming.deal_state import (
    LatestDealState,
    StreamingForecast,
    SlidingWindowWins,
)
from dealtrail.streaming.live_table import StreamingUpsertTable
from dealtrail.streaming.sequences import IdleAlerts, StreamingTransitions, QuoteToWin
from dealtrail.tables import BRONZE, LAYERS, MARTS, SILVER, gold

logger = logging.getLogger(__name__)

# Streaming jobs grouped by source: topic records or a directory of staged events.
RECORD_STREAMS = {"silver": StreamingSilver, "quality": QualityMonitor}
EVENT_STREAMS = {
    "latest-state": LatestDealState,
    "forecast": StreamingForecast,
    "sliding-wins": SlidingWindowWins,
    "transitions": StreamingTransitions,
    "quote-to-win": QuoteToWin,
    "idle-alerts": IdleAlerts,
}
UPSERTED_STREAMS = {
    name: job_class
    for name, job_class in (RECORD_STREAMS | EVENT_STREAMS).items()
    if issubclass(job_class, StreamingUpsertTable)
}


class JobFailedError(RuntimeError):
    """Raised when a job runs to completion but its data fails validation."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.job(spark or build_session(settings=LARGE_STATE_SETTINGS), options)
    except (
        ConcurrentRunError,
        DeliveryError,
        JobFailedError,
        MissingTableError,
        SilverGateError,
        serving.UnknownStageError,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0


def run_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish events from the CRM outbox to the topic."""
    try:
        publish(
            read_validated(spark, options.outbox, schemas.OUTBOX_SCHEMA),
            _create_topic(spark, options),
        )
    except DeliveryError as error:
        if options.undelivered:
            error.undelivered.write.parquet(options.undelivered)
        raise


def run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill bronze with externally landed rows. Idempotent per label."""
    warehouse = _create_warehouse(spark, options)
    landed_df = read_validated(spark, options.landed, schemas.BRONZE_SCHEMA)
    summarize_bronze(backfill(landed_df, warehouse, options.label))


def run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest new topic records into bronze."""
    summarize_bronze(
        ingest(_create_topic(spark, options), _create_warehouse(spark, options))
    )


def run_clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild silver from bronze, apply the quality gate and publish the staging view."""
    warehouse = _create_warehouse(spark, options)
    with exclusive_run(warehouse.root):
        rebuild_silver(warehouse.read(BRONZE), warehouse)
        publish_staging_view(warehouse)


def run_quarantine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Split bronze into valid and quarantined events, then replay the recoverable ones."""
    warehouse = _create_warehouse(spark, options)
    with exclusive_run(warehouse.root):
        if not options.replay_only:
            split_quarantine(warehouse.read(BRONZE), warehouse)
        replay_quarantine(warehouse)


def run_gold(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the seven gold tables from the silver table or a table of staged events."""
    warehouse = _create_warehouse(spark, options)
    with exclusive_run(warehouse.root):
        if options.events:
            events_df = read_validated(
                spark, options.events, schemas.STAGED_EVENT_SCHEMA
            )
        else:
            events_df = publish_staging_view(warehouse)
        build_gold(events_df, warehouse, options.as_of)


def run_check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the data quality checks on the stored gold tables."""
    warehouse = _create_warehouse(spark, options)
    with exclusive_run(warehouse.root):
        result = check_gold(warehouse)
    if not result.passed:
        raise JobFailedError(f"{len(result.failed_checks)} checks failed")


def run_drift(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare the stored gold tables with a rebuild from silver and report drifted keys."""
    warehouse = _create_warehouse(spark, options)
    drift_df = materialize(
        audit_drift(to_staging(warehouse.read(SILVER)), warehouse, options.as_of)
    )
    if options.target:
        drift_df.write.parquet(options.target)
    if not drift_df.isEmpty():
        drift_df.show(truncate=False)
        raise JobFailedError(f"{drift_df.count()} keys have drifted")


def run_handover(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest, clean, validate and build gold as standard catalog tables in the given format."""
    layer_schemas = dict(zip(LAYERS, options.schemas, strict=True))
    tables = CatalogTables(
        spark, options.warehouse, layer_schemas, options.table_format
    )
    publish_to_catalog(
        bronze_rows(_create_topic(spark, options).stream()), tables, options.as_of
    )


def run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest, clean, validate, build gold and run its data quality checks."""
    topic = _create_topic(spark, options)
    warehouse = _create_warehouse(spark, options)
    if options.incremental:
        result = IncrementalRefresh(warehouse).run(topic, options.as_of)
    else:
        result = refresh(topic, warehouse, options.as_of)
    if not result.succeeded:
        raise JobFailedError(f"The refresh failed on: {', '.join(result.failures)}")


def run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a Parquet snapshot of the four marts for the dashboard."""
    warehouse = _create_warehouse(spark, options)
    marts = {mart: warehouse.read(gold(mart)) for mart in MARTS}
    serving.export_marts(
        marts, serving.ExportedMarts(SharedPath(spark, options.target))
    )


def run_dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the dashboard panels from the warehouse or an export."""
    if options.export:
        source = serving.ExportedMarts(SharedPath(spark, options.export))
    else:
        source = serving.LiveMarts(_create_warehouse(spark, options))
    for title, panel_df in serving.load_dashboard(source).items():
        print(title)
        panel_df.show(truncate=False)


def run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the changes from an incremental refresh or streaming job into its tables."""
    if options.stream:
        UPSERTED_STREAMS[options.stream](SharedPath(spark, options.folder)).compact()
    else:
        IncrementalRefresh(Warehouse(spark, options.folder)).compact()


def run_expired(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the paths of superseded table versions for a retention job."""
    for path in find_expired_paths(SharedPath(spark, options.folder)):
        print(path)


def run_record_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a streaming table from topic records."""
    table = RECORD_STREAMS[options.table](SharedPath(spark, options.target))
    table.run(_create_topic(spark, options).stream(), options.every)


def run_event_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a streaming table from staged events arriving in a directory."""
    table = EVENT_STREAMS[options.table](SharedPath(spark, options.target))
    table.run(
        stream_files(SharedPath(spark, options.events), schemas.STAGED_EVENT_SCHEMA),
        options.every,
    )
    if isinstance(table, IdleAlerts):
        table.advance(datetime.now(UTC))


def run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    result_df = options.query(spark, options.data)
    if options.target:
        result_df.write.parquet(options.target)
    else:
        result_df.show(truncate=False)


def _resolve_query(dotted_name: str) -> Callable:
    module_name, _, function_name = dotted_name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"{__package__}.queries.{module_name}"),
            function_name,
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"there is no query {dotted_name!r}: {error}"
        ) from error


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.name, options.table_format)


def _create_topic(spark: SparkSession, options: argparse.Namespace) -> Topic:
    connector_options = (
        json.loads(options.connection.read_text()) if options.connection else {}
    )
    if options.kafka_topic:
        return KafkaTopic(spark, options.kafka_topic, connector_options)
    return FileTopic(spark, options.topic_files, options=connector_options)


def _build_parser() -> argparse.ArgumentParser:
    topic_parser = argparse.ArgumentParser(add_help=False)
    exclusive_group = topic_parser.add_mutually_exclusive_group(required=True)
    exclusive_group.add_argument("--kafka-topic", help="name of a Kafka topic")
    exclusive_group.add_argument(
        "--topic-files", help="Parquet file or folder of topic records"
    )
    topic_parser.add_argument(
        "--connection", type=Path, help="JSON file of Spark connector options"
    )

    catalog_parser = argparse.ArgumentParser(add_help=False)
    catalog_parser.add_argument(
        "--name", default="crm", help="prefix of the SQL schemas"
    )
    catalog_parser.add_argument(
        "--table-format", default="parquet", help="file format of the tables"
    )
    warehouse_parser = argparse.ArgumentParser(add_help=False, parents=[catalog_parser])
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )

    source_parser = argparse.ArgumentParser(add_help=False)
    exclusive_group = source_parser.add_mutually_exclusive_group(required=True)
    exclusive_group.add_argument("--warehouse", help="root folder of the stored tables")
    exclusive_group.add_argument("--export", help="folder of an export")

    as_of_parser = argparse.ArgumentParser(add_help=False)
    today = datetime.now(UTC).date()
    as_of_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=today, help="last snapshot day"
    )

    stream_parser = argparse.ArgumentParser(add_help=False)
    stream_parser.add_argument(
        "--target", required=True, help="folder for the table and its checkpoint"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(name, help=job.__doc__, parents=parents)
        subparser.set_defaults(job=job)
        return subparser.add_argument

    add_argument = add_command("publish", run_publish, topic_parser)
    add_argument("--outbox", required=True, help="Parquet table of queued events")
    add_argument(
        "--undelivered",
        help="new folder for the rows that a failed run leaves to be sent",
    )
    add_argument = add_command("backfill", run_backfill, warehouse_parser)
    add_argument("--landed", required=True, help="Parquet table of bronze rows")
    add_argument(
        "--label", default="backfill", help="name by which a repeat is recognised"
    )
    add_command("ingest", run_ingest, topic_parser, warehouse_parser)
    add_command("clean", run_clean, warehouse_parser)
    add_argument = add_command("quarantine", run_quarantine, warehouse_parser)
    add_argument(
        "--replay-only", action="store_true", help="start from the stored quarantine"
    )
    add_argument = add_command("gold", run_gold, warehouse_parser, as_of_parser)
    add_argument("--events", help="Parquet table of staged events")
    add_command("check", run_check, warehouse_parser)
    add_argument = add_command("drift", run_drift, warehouse_parser, as_of_parser)
    add_argument("--target", help="new Parquet folder for all drifted keys")
    add_argument = add_command("handover", run_handover, topic_parser, as_of_parser)
    add_argument(
        "--warehouse",
        required=True,
        help="root folder of the tables and the checkpoint",
    )
    add_argument(
        "--schemas",
        nargs=3,
        default=LAYERS,
        metavar=LAYERS,
        help="SQL schema of each layer",
    )
    add_argument(
        "--table-format", default="parquet", help="format of the catalog tables"
    )
    add_argument = add_command(
        "refresh", run_refresh, topic_parser, warehouse_parser, as_of_parser
    )
    add_argument(
        "--incremental",
        action="store_true",
        help="merge new records instead of rebuilding",
    )
    add_argument = add_command("export", run_export, warehouse_parser)
    add_argument("--target", required=True, help="folder for the export")
    add_command("dashboard", run_dashboard, catalog_parser, source_parser)
    add_argument = add_command("compact", run_compact)
    add_argument("folder", help="root of a warehouse or a streaming job")
    add_argument(
        "--stream",
        choices=UPSERTED_STREAMS,
        help="the streaming job that keeps this folder",
    )
    add_argument = add_command("expired", run_expired)
    add_argument("folder", help="root of a warehouse or a streaming job")
    add_argument = add_command(
        "stream-records", run_record_stream, topic_parser, stream_parser
    )
    add_argument("table", choices=RECORD_STREAMS)
    add_argument = add_command("stream-events", run_event_stream, stream_parser)
    add_argument("table", choices=EVENT_STREAMS)
    add_argument("--events", required=True, help="Parquet folder of staged events")
    add_argument = add_command("query", run_query)
    add_argument(
        "query",
        type=_resolve_query,
        help="module and function, such as marts.revenue_forecast",
    )
    add_argument("--data", required=True, help="folder of input tables")
    add_argument(
        "--target",
        help="new Parquet folder for the result; without it, the first rows are shown",
    )
    return parser
