"""Cleaning: parse bronze payloads, keep each event's first arrival, and flag what is wrong.

Flags never filter. A defective event stays in silver, where the checks can trace it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    current_timestamp,
    explode,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    replace,
    size,
    timestamp_millis,
    when,
)

from dealtrail.functions.clock import parse_iso_timestamp
from dealtrail.functions.numbers import row_count, sum_or_zero
from dealtrail.operators.dedup import first_per_key
from dealtrail.operators.joins import union_by_name
from dealtrail.schemas import ARRIVAL_ORDER, PAYLOAD_SCHEMA, TOPIC_POSITION, to_ddl
from dealtrail.vocabulary import STAGE_CHANGED

# The columns of a parsed event, and their types.
EVENT_COLUMNS = {
    "event_id": "string",
    "deal_id": "string",
    "event_type": "string",
    "owner": "string",
    "deal_name": "string",
    "deal_value_rm": "decimal(10,2)",
    "old_stage": "string",
    "new_stage": "string",
    "event_timestamp": "timestamp",
    "metadata_source": "string",
    "metadata_vertical": "string",
}
QUALITY_FLAGS = "_quality_flags"
SILVER_COLUMNS = EVENT_COLUMNS | {
    "_kafka_partition": "int",
    "_kafka_offset": "bigint",
    "_kafka_timestamp": "timestamp",
    "_ingested_at": "timestamp",
    QUALITY_FLAGS: "array<string>",
}
SILVER_SCHEMA = to_ddl(SILVER_COLUMNS)

# Silver columns that the staging view renames.
STAGING_COLUMN_RENAMES = {
    "owner": "deal_owner",
    "deal_value_rm": "deal_value",
    "metadata_vertical": "deal_vertical",
}

# Quality flags, in the order in which a row lists them, and the SQL condition for each.
FLAG_RULES = {
    "malformed_json": "is_malformed",
    "missing_event_id": "event_id IS NULL AND NOT is_malformed",
    "missing_deal_value": "deal_value_rm IS NULL",
    "missing_stage": "new_stage IS NULL",
    "missing_timestamp": "event_timestamp IS NULL",
    "stage_unchanged": f"event_type = '{STAGE_CHANGED}' AND old_stage = new_stage",
}

# The same flags, with broken JSON and JSON that is no object counted as malformed too.
STRICT_FLAG_RULES = FLAG_RULES | {
    "malformed_json": "is_unreadable",
    "missing_event_id": "event_id IS NULL AND NOT is_unreadable",
}

# Reasons to quarantine an event whose payload could be read.
QUARANTINE_RULES = {
    "missing_event_id": FLAG_RULES["missing_event_id"],
    "missing_deal_id": "deal_id IS NULL",
    "missing_deal_value": FLAG_RULES["missing_deal_value"],
    "missing_stage": FLAG_RULES["missing_stage"],
    "missing_timestamp": FLAG_RULES["missing_timestamp"],
    "stage_unchanged": FLAG_RULES["stage_unchanged"],
}

# The two other forms in which an amount or a time can be read without guessing.
_AMOUNT_TEXT_PATTERN = r"\ARM ([0-9]{1,3}(?:,[0-9]{3})*+\.[0-9]{2})\z"
_EPOCH_MILLIS_PATTERN = r"\A([0-9]{13})\z"

# Reasons to keep a silver table away from gold.
QUALITY_GATE_RULES = {
    "empty": "silver_rows = 0",
    "larger_than_bronze": "silver_rows > bronze_rows",
    "duplicate_event_id": "duplicate_event_ids > 0",
}


def parse_payloads(bronze: DataFrame) -> DataFrame:
    """One flat, typed event per bronze row. A bad field becomes null and never fails the job.

    The other bronze columns are kept, with the key as `record_key`. `is_malformed` marks null and
    blank payloads. `is_unreadable` marks all that are no JSON object, whose fields are all null.
    """
    parsed = from_json(
        "raw_payload",
        f"{PAYLOAD_SCHEMA}, _corrupt string",
        {"columnNameOfCorruptRecord": "_corrupt"},
    )
    # The parser reports a mistyped field and broken syntax alike, and may keep fields from before
    # the break. Only the payloads that it reports are read a second time to tell the two apart.
    verdicts = {
        "is_malformed": isnull("parsed"),
        "is_unreadable": expr(
            "parsed IS NULL"
            " OR (parsed._corrupt IS NOT NULL AND json_object_keys(raw_payload) IS NULL)"
        ),
    }
    event = col("event")
    conversions = {
        "deal_value_rm": event["deal_value_rm"].try_cast(
            EVENT_COLUMNS["deal_value_rm"]
        ),
        "event_timestamp": parse_iso_timestamp(event["timestamp"]),
        "metadata_source": col("event.metadata.source"),
        "metadata_vertical": col("event.metadata.vertical"),
    }
    # A generator's output is never inlined, so filters on the fields do not parse the text again.
    return (
        bronze.withColumnRenamed("deal_id", "record_key")
        .withColumn("parsed", explode(array(parsed)))
        .withColumns(verdicts)
        .withColumn("event", when(~col("is_unreadable"), col("parsed")))
        .withColumns(
            {name: conversions.get(name, event[name]) for name in EVENT_COLUMNS}
        )
        .drop("parsed", "event")
    )


def event_dedup_key() -> Column:
    """What makes two records copies: the same event id or, without one, the same topic position."""
    by_id = concat(lit("id:"), "event_id")
    return coalesce(by_id, concat_ws(":", lit("at"), *TOPIC_POSITION))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """The first copy of each event, even where later copies differ from it."""
    return first_per_key(events, [event_dedup_key()], ARRIVAL_ORDER)


def violated_rule_names(rules: Mapping[str, str]) -> Column:
    """The names, in order, of the rules whose SQL condition holds for a row."""
    return array_compact(array(*(when(expr(sql), name) for name, sql in rules.items())))


def to_silver(events: DataFrame, rules: Mapping[str, str] = FLAG_RULES) -> DataFrame:
    """Give parsed events their quality flags and the time of cleaning."""
    stamps = {
        "_ingested_at": current_timestamp(),
        QUALITY_FLAGS: violated_rule_names(rules),
    }
    return events.withColumns(stamps)


def clean_events(bronze: DataFrame, rules: Mapping[str, str] = FLAG_RULES) -> DataFrame:
    """The silver table: one typed, flagged row per event, stamped with the time of cleaning."""
    return to_silver(deduplicate_events(parse_payloads(bronze)), rules).select(
        *SILVER_COLUMNS
    )


def classify_events(bronze: DataFrame) -> DataFrame:
    """Silver rows with the `reasons` to quarantine each, and the payload where there are any."""
    events = to_silver(
        deduplicate_events(_add_quarantine_reasons(parse_payloads(bronze)))
    )
    return events.select(*SILVER_COLUMNS, "reasons", "raw_payload")


def repair_quarantined(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows with amounts such as `RM 1,250.00` and epoch milliseconds read after all.

    Flags and `reasons` are brought up to date. `is_repaired` marks the payloads with such a value,
    and `is_changed` the rows that did not hold it yet.
    """
    is_unreadable = array_contains("reasons", "malformed_json")
    readable = when(~is_unreadable, col("raw_payload"))
    sent = from_json(readable, "deal_value_rm string, timestamp string")
    digits = replace(
        regexp_extract(sent["deal_value_rm"], _AMOUNT_TEXT_PATTERN, 1), lit(",")
    )
    milliseconds = regexp_extract(sent["timestamp"], _EPOCH_MILLIS_PATTERN, 1).try_cast(
        "bigint"
    )
    readings = {
        "_amount": digits.try_cast(EVENT_COLUMNS["deal_value_rm"]),
        "_time": timestamp_millis(milliseconds),
        "is_malformed": array_contains(QUALITY_FLAGS, "malformed_json"),
    }
    repairs = {
        "deal_value_rm": coalesce("_amount", "deal_value_rm"),
        "event_timestamp": coalesce("_time", "event_timestamp"),
        "is_repaired": isnotnull("_amount") | isnotnull("_time"),
    }
    reasons = when(is_unreadable, col("reasons")).otherwise(
        violated_rule_names(QUARANTINE_RULES)
    )
    verdicts = {
        QUALITY_FLAGS: violated_rule_names(FLAG_RULES),
        "is_changed": reasons != col("reasons"),
        "reasons": reasons,
    }
    repaired = (
        quarantine.withColumns(readings).withColumns(repairs).withColumns(verdicts)
    )
    return repaired.drop(*readings)


def staging_columns() -> list[str]:
    """The select list that shows silver under business names."""
    return [
        f"{name} AS {STAGING_COLUMN_RENAMES.get(name, name)}" for name in SILVER_COLUMNS
    ]


def to_staging(silver: DataFrame, valid_only: bool = False) -> DataFrame:
    """Silver under business names, which is what the gold models read."""
    rows = silver.where(size(QUALITY_FLAGS) == 0) if valid_only else silver
    return rows.selectExpr(*staging_columns())


def with_flag_text(events: DataFrame) -> DataFrame:
    """Replace the list of flags by the comma-separated text `quality_flags`."""
    return events.withColumn("quality_flags", array_join(QUALITY_FLAGS, ",")).drop(
        QUALITY_FLAGS
    )


def gate(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """One row that says whether `silver` may feed gold, and names every rule that it breaks."""
    copies = silver.groupBy("event_id").agg(row_count().alias("copies"))
    silver_counts = copies.agg(
        sum_or_zero("copies").alias("silver_rows"),
        count_if(expr("event_id IS NOT NULL AND copies > 1")).alias(
            "duplicate_event_ids"
        ),
    )
    counts = union_by_name(
        [bronze.agg(row_count().alias("bronze_rows")), silver_counts]
    )
    return (
        counts.agg(*(F.sum(column).alias(column) for column in counts.columns))
        .select(
            "bronze_rows",
            "silver_rows",
            expr("bronze_rows - silver_rows").alias("deduped_rows"),
            "duplicate_event_ids",
            array_join(violated_rule_names(QUALITY_GATE_RULES), ",").alias(
                "failed_rules"
            ),
        )
        .withColumn("passed", col("failed_rules") == "")
    )


def _add_quarantine_reasons(parsed: DataFrame) -> DataFrame:
    """Sound events shed their payload here, so that it does not cross the shuffle."""
    unreadable = when(col("is_unreadable"), lit(["malformed_json"]))
    triaged = parsed.withColumn(
        "reasons", unreadable.otherwise(violated_rule_names(QUARANTINE_RULES))
    )
    return triaged.withColumn(
        "raw_payload", when(size("reasons") > 0, col("raw_payload"))
    )
