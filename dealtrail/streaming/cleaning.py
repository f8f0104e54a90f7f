"""Streaming jobs that clean topic records and monitor their data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, window

from dealtrail.functions.numbers import row_count
from dealtrail.plans.silver import (
    FLAG_RULES,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    to_silver,
    event_dedup_key,
    parse_payloads,
)
from dealtrail.plans.wire import bronze_rows
from dealtrail.schemas import ARRIVAL_ORDER, to_ddl
from dealtrail.streaming.live_table import StreamingAggregate

# Alert when the percentage of flagged records in an hourly window exceeds this threshold.
ALERT_THRESHOLD_PERCENT = 5


class StreamingSilver(StreamingAggregate):
    """Deduplicated silver events. Keeps the earliest arrival, regardless of processing order."""

    key = ("identity",)
    schema = f"identity string, {SILVER_SCHEMA}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        value_columns = [name for name in SILVER_COLUMNS if name not in ARRIVAL_ORDER]
        return (
            to_silver(parse_payloads(bronze_rows(stream)))
            .groupBy(event_dedup_key().alias("identity"))
            .agg(F.min(struct(*ARRIVAL_ORDER, *value_columns)).alias("first"))
            .select("identity", "first.*")
        )

    def read(self) -> DataFrame:
        return super().read().drop("identity")


class QualityMonitor(StreamingAggregate):
    """Record counts per quality flag and UTC arrival hour, including duplicates."""

    key = ("hour_start",)
    buckets = 1
    schema = to_ddl(
        {"hour_start": "timestamp"}
        | dict.fromkeys(["record_count", "flagged_records", *FLAG_RULES], "bigint")
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        any_flag_sql = " OR ".join(
            f"({condition})" for condition in FLAG_RULES.values()
        )
        return (
            parse_payloads(bronze_rows(stream))
            .groupBy(window("_kafka_timestamp", "1 hour")["start"].alias("hour_start"))
            .agg(
                row_count().alias("record_count"),
                count_if(expr(any_flag_sql)).alias("flagged_records"),
                *(count_if(expr(sql)).alias(flag) for flag, sql in FLAG_RULES.items()),
            )
        )

    def read(self) -> DataFrame:
        is_alert = (
            col("flagged_records") * 100 > col("record_count") * ALERT_THRESHOLD_PERCENT
        )
        return super().read().withColumn("is_alert", is_alert)
