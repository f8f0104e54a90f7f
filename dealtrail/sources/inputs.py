"""Readers for the input tables, each a Parquet file or directory named `<table>.parquet`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from dealtrail import schemas
from dealtrail.sources.paths import SharedPath
from dealtrail.sources.topics import FileTopic


def get_table_path(spark: SparkSession, data_dir: str, table: str) -> SharedPath:
    return SharedPath(spark, f"{data_dir}/{table}.parquet")


def read_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed deal events with business-facing column names."""
    return _read(spark, data_dir, "staged_deal_events", schemas.STAGED_EVENT_SCHEMA)


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read previously ingested bronze rows."""
    return _read(spark, data_dir, "raw_deal_events", schemas.BRONZE_SCHEMA)


def topic(spark: SparkSession, data_dir: str) -> FileTopic:
    """Return the topic of records pending ingestion."""
    return FileTopic(spark, get_table_path(spark, data_dir, "deal_topic").uri)


def outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CRM events pending publication."""
    return _read(spark, data_dir, "crm_outbox", schemas.OUTBOX_SCHEMA)


def read_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the activity log, whose events belong to users rather than deals."""
    return _read(spark, data_dir, "events", schemas.USER_ACTIVITY_SCHEMA)


def read_report_dates(spark: SparkSession, data_dir: str) -> list[date]:
    """Return the distinct report dates in ascending order.

    They are safe to collect because there is at most one per calendar day.
    """
    dates_df = _read(spark, data_dir, "report_dates", schemas.REPORT_DATE_SCHEMA)
    return sorted(dates_df.agg(collect_set("report_date")).first()[0])


def _read(spark: SparkSession, data_dir: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(get_table_path(spark, data_dir, table).uri)
