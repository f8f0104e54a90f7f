"""Feed audits for missing, duplicate and late records, key mismatches and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    map_entries,
    map_from_arrays,
    schema_of_variant,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    translate,
    try_parse_json,
    try_variant_get,
    unix_micros,
    when,
    xxhash64,
)

from dealtrail.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    elapsed_micros,
)
from dealtrail.functions.constants import map_lookup
from dealtrail.functions.numbers import sum_money, row_count, sum_or_zero
from dealtrail.operators.joins import union_by_name
from dealtrail.operators.sequences import find_sequence_defects
from dealtrail.operators.timeline import Timeline, max_before
from dealtrail.plans.events import filter_valid_events
from dealtrail.plans.silver import EVENT_COLUMNS, parse_payloads
from dealtrail.schemas import ARRIVAL_ORDER, TOPIC_POSITION

# The JSON type of each declared payload field.
DECLARED_JSON_TYPES = {
    "event_id": "string",
    "deal_id": "string",
    "event_type": "string",
    "owner": "string",
    "deal_name": "string",
    "deal_value_rm": "number",
    "old_stage": "string",
    "new_stage": "string",
    "timestamp": "string",
    "metadata": "object",
    "metadata.source": "string",
    "metadata.vertical": "string",
}

# Arrival lag buckets with exclusive upper bounds in seconds. Larger lags are labelled "longer".
LAG_BUCKETS = {
    "ahead": 0,
    "minute": 60,
    "hour": SECONDS_PER_HOUR,
    "day": SECONDS_PER_DAY,
    "week": 7 * SECONDS_PER_DAY,
}

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def duplicate_event_ids(bronze: DataFrame) -> DataFrame:
    """Return event ids that appear more than once in bronze, flagging conflicting duplicates.

    Duplicates are compared by a hash of their parsed fields, so only narrow rows are shuffled.
    """
    digest = xxhash64(to_json(struct(*EVENT_COLUMNS, unix_micros("event_timestamp"))))
    events = parse_payloads(bronze).where("event_id IS NOT NULL")
    deliveries_df = events.groupBy(
        "event_id", *ARRIVAL_ORDER, digest.alias("digest")
    ).count()
    id_stats_df = deliveries_df.groupBy("event_id").agg(
        F.sum("count").alias("copies"),
        row_count().alias("deliveries"),
        (F.min("digest") != F.max("digest")).alias("is_conflicting"),
        F.min("_kafka_timestamp").alias("first_seen"),
        F.max("_kafka_timestamp").alias("last_seen"),
    )
    return id_stats_df.where("copies > 1")


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Return events that a CRM saved more than once under different ids.

    Deduplication is by event id, so all of them are kept. Each extra copy of a stage change adds a
    zero-hour transition that biases the stage's velocity metrics downward.
    """
    content_cols = [
        "deal_id",
        "event_timestamp",
        "event_type",
        "old_stage",
        "new_stage",
        "deal_value",
    ]
    valid_df = (
        filter_valid_events(events)
        .where("event_id IS NOT NULL")
        .select(*content_cols, "deal_owner", "event_id")
    )
    id_counts_df = valid_df.groupBy(*content_cols, "deal_owner").agg(
        count_distinct("event_id").alias("event_ids")
    )
    return id_counts_df.where("event_ids > 1")


def find_offset_gaps_and_duplicates(bronze: DataFrame) -> DataFrame:
    """Return the offset ranges that are missing or duplicated in bronze, per Kafka partition."""
    return find_sequence_defects(bronze, *TOPIC_POSITION).withColumnsRenamed(
        {"first": "first_offset", "last": "last_offset", "affected": "affected_records"}
    )


def find_record_key_mismatches(bronze: DataFrame) -> DataFrame:
    """Return records whose key differs from the payload's deal id, breaking per-deal ordering."""

    def ascii_lower(column: str) -> Column:
        return translate(column, _UPPER_CASE, _UPPER_CASE.lower())

    mismatch_type = (
        when(isnull("record_key"), "no_key")
        .when(ascii_lower("record_key") == ascii_lower("deal_id"), "case_only")
        .otherwise("other_deal")
    )
    return (
        parse_payloads(bronze)
        .where("deal_id IS NOT NULL AND NOT deal_id <=> record_key")
        .select(
            *TOPIC_POSITION,
            "event_id",
            "record_key",
            col("deal_id").alias("payload_deal_id"),
            mismatch_type.alias("problem"),
        )
        .distinct()
    )


def detect_payload_schema_drift(bronze: DataFrame) -> DataFrame:
    """Compare the fields and JSON types observed in payloads with the declared schema.

    If a payload has the same path both flattened and nested, it counts once per distinct type.
    """
    payload = explode(array(try_parse_json("raw_payload"))).alias("payload")
    observed_fields = array_union(
        _extract_field_types("$", ""), _extract_field_types("$.metadata", "metadata.")
    )
    profile_df = (
        bronze.select("_kafka_timestamp", payload)
        .select(
            col("_kafka_timestamp").alias("seen"),
            explode(observed_fields).alias("field"),
        )
        .groupBy("field")
        .agg(row_count().alias("row_count"), *_first_and_last_seen("seen", "seen"))
    )
    json_type, field_path = (split("field", " ", 2)[i] for i in (0, 1))
    declared_type = map_lookup(field_path, DECLARED_JSON_TYPES)
    drift_status = (
        when(declared_type.isNull(), "undeclared")
        .when(json_type.isin(declared_type, "null"), "declared")
        .otherwise("wrong_type")
    )
    return profile_df.select(
        field_path.alias("field_path"),
        json_type.alias("json_type"),
        drift_status.alias("verdict"),
        "*",
    ).drop("field")


def _extract_field_types(json_path: str, prefix: str) -> Column:
    """Return a "<JSON type> <path>" string per field of the `payload` object at `json_path`."""
    json_types = {"VOID": "null"} | {
        name.upper(): name for name in ("string", "boolean", "object", "array")
    }
    type_map = map_from_arrays(lit(list(json_types)), lit(list(json_types.values())))

    def format_field(field: Column) -> Column:
        spark_type = substring_index(schema_of_variant(field["value"]), "<", 1)
        json_type = coalesce(type_map[spark_type], lit("number"))
        return concat(json_type, lit(f" {prefix}"), field["key"])

    fields = try_variant_get("payload", json_path, "map<string, variant>")
    return coalesce(transform(map_entries(fields), format_field), array())


def profile_arrival_lag(events: DataFrame) -> DataFrame:
    """Bucket each source's events by arrival lag and count those out of order within their deal."""
    arrival_timeline = Timeline.of(events, ["deal_id"], ARRIVAL_ORDER)
    lag_micros = elapsed_micros("event_timestamp", "_kafka_timestamp")
    bucket = when(lag_micros.isNull(), "undated")
    for name, seconds in LAG_BUCKETS.items():
        bucket = bucket.when(lag_micros < seconds * MICROS_PER_SECOND, name)
    is_out_of_order = expr("deal_id IS NOT NULL AND event_timestamp < newest_seen")
    buckets_df = (
        arrival_timeline.measure(newest_seen=max_before("event_timestamp"))
        .rows.groupBy("metadata_source", bucket.otherwise("longer").alias("lag_band"))
        .agg(
            row_count().alias("event_count"),
            (F.max(lag_micros) / MICROS_PER_SECOND).alias("max_lag_seconds"),
            count_if(is_out_of_order).alias("out_of_order"),
        )
    )
    source_total = F.sum("event_count").over(Window.partitionBy("metadata_source"))
    source_share = (col("event_count") / source_total).alias("source_share")
    return buckets_df.select(
        "metadata_source",
        "lag_band",
        "event_count",
        source_share,
        "max_lag_seconds",
        "out_of_order",
    )


def reconcile(outbox: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count rows per event id that were sent, landed in bronze, or were sent but have no match.

    Both sides are unioned and grouped by the compared columns. Avoiding a join means duplicate
    events cause no fan-out.
    """
    compare_cols = ["event_id", "deal_id", "event_type", "new_stage"]
    sent_df = outbox.selectExpr(
        *compare_cols, "metadata.vertical", "deal_value_rm AS amount", "true AS is_sent"
    )
    landed_df = parse_payloads(bronze).selectExpr(
        *compare_cols,
        "metadata_vertical AS vertical",
        "CAST(deal_value_rm AS double) AS amount",
        "deal_value_rm",
        "false AS is_sent",
    )
    counts_df = (
        union_by_name([sent_df, landed_df])
        .groupBy(*compare_cols, "vertical", "amount")
        .agg(
            count_if("is_sent").alias("sent"),
            count_if(~col("is_sent")).alias("landed"),
            F.sum("deal_value_rm").alias("value"),
        )
    )
    return counts_df.groupBy("event_id").agg(
        F.sum("sent").alias("sent_rows"),
        F.sum("landed").alias("landed_rows"),
        sum_or_zero("sent", where=col("landed") == 0).alias("altered_rows"),
        sum_money("value").alias("landed_value"),
    )


def _first_and_last_seen(first_seen_col: str, last_seen_col: str) -> list[Column]:
    return [
        F.min(first_seen_col).alias("first_seen"),
        F.max(last_seen_col).alias("last_seen"),
    ]
