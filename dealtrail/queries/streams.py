"""Queries that run each streaming job by replaying a full input table in micro-batches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealtrail.plans.silver import with_flag_text
from dealtrail.queries import CUTOFF
from dealtrail.schemas import ARRIVAL_ORDER, STAGED_EVENT_SCHEMA, TOPIC_RECORD_SCHEMA
from dealtrail.sources import inputs
from dealtrail.sources.scratch import create_scratch_dir
from dealtrail.streaming.cleaning import StreamingSilver, QualityMonitor
from dealtrail.streaming.deal_state import (
    LatestDealState,
    StreamingForecast,
    SlidingWindowWins,
)
from dealtrail.streaming.live_table import StreamingTable
from dealtrail.streaming.replay import replay
from dealtrail.streaming.sequences import IdleAlerts, StreamingTransitions, QuoteToWin


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, deduplicate and flag topic records, writing them to silver as they arrive."""
    silver_df = _replay_records(
        StreamingSilver(create_scratch_dir(spark)), data_dir
    ).read()
    return with_flag_text(silver_df).drop("_ingested_at")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid topic records per hour and alert on hours with poor data quality."""
    return _replay_records(QualityMonitor(create_scratch_dir(spark)), data_dir).read()


def stream_latest_deal_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each deal's latest state, without letting a late event overwrite a newer one."""
    return _replay_events(LatestDealState(create_scratch_dir(spark)), data_dir).read()


def stream_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the weighted forecast by vertical and stage, reallocating value as deals change."""
    return _replay_events(StreamingForecast(create_scratch_dir(spark)), data_dir).read()


def stream_sliding_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track deals created, won and lost per vertical over seven-day sliding windows."""
    return _replay_events(SlidingWindowWins(create_scratch_dir(spark)), data_dir).read()


def stream_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit transitions with their time in stage, and correct them for late-arriving events."""
    return _replay_events(
        StreamingTransitions(create_scratch_dir(spark)), data_dir
    ).read()


def stream_quote_to_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each quote to the win that follows it within 14 days, regardless of arrival order."""
    return _replay_events(QuoteToWin(create_scratch_dir(spark)), data_dir).read()


def stream_idle_alerts(
    spark: SparkSession, data_dir: str, until: datetime = CUTOFF
) -> DataFrame:
    """Alert on open deals that are inactive for over a week, and close or retract the alerts."""
    alerts = IdleAlerts(create_scratch_dir(spark), until)
    _replay_events(alerts, data_dir)
    alerts.advance(until)
    return alerts.read()


def _replay_records(job: StreamingTable, data_dir: str) -> StreamingTable:
    records_path = inputs.get_table_path(job.folder.spark, data_dir, "deal_topic")
    replay(
        records_path,
        TOPIC_RECORD_SCHEMA,
        ["record_timestamp", "record_partition", "record_offset"],
        job,
    )
    return job


def _replay_events(job: StreamingTable, data_dir: str) -> StreamingTable:
    events_path = inputs.get_table_path(
        job.folder.spark, data_dir, "staged_deal_events"
    )
    replay(events_path, STAGED_EVENT_SCHEMA, ARRIVAL_ORDER, job)
    return job
