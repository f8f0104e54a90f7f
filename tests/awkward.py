"""Synthetic input tables with a high rate of edge cases.

Values are drawn from very small pools, so ties, nulls, duplicates and boundary values are frequent.
The data is skewed: one deal has a third of the events. Payloads are deliberately corrupted.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

from tests.builders import as_record, write_tables

STAGES = (
    4 * ["Enquiry", "Quoted", "Won"]
    + 2 * ["Invoiced", "Lost"]
    + ["On Hold", "LOST", "", None]
)
EVENT_TYPES = (
    6 * ["stage_changed"]
    + 3 * ["deal_created", "value_updated"]
    + ["deal_lost", "note", None]
)
OWNERS = ["ana", "Ana", "ana ", "ben", "Zoë", "Zoë", "ｚ", "\U0001f600", "", None]
DEAL_NAMES = ["roof", 'the "big" one\\\n\t', "屋顶", "", None]
AMOUNTS = 3 * ["100.00", "100.05", "101.15", "99.99"] + [
    "0.00",
    "-7.35",
    "99999999.99",
    None,
]
WIRE_AMOUNTS = [100, 12.5, 1.005, -0.005, 99999999.994, 99999999.995, 3e9, 0.0, None]
INVALID_TIMESTAMPS = [
    "01/03/2024",
    "2024-02-30T10:00:00Z",
    "soon",
    "",
    "2024",
    1709251200000,
    None,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " \t",
    "{}",
    "[]",
    "17",
    '"ping"',
    "null",
    "{cut",
    '[{"event_id": "e1"}]',
]

_FIRST_DAY = datetime(2024, 2, 21, tzinfo=UTC)
_TIMESTAMP_JITTER = 5 * [timedelta()] + [
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
    timedelta(milliseconds=250),
    timedelta(hours=5, minutes=30),
    timedelta(hours=23),
]


def write_edge_case_tables(folder: Path, seed: int, num_events: int = 450) -> str:
    rng = random.Random(seed)
    staged_rows = [
        _random_staged_event(rng, index, num_events) for index in range(num_events)
    ]
    bronze_rows = [_random_bronze_row(rng, row) for row in staged_rows]
    pending_rows = bronze_rows[: num_events // 3]
    bronze_rows = bronze_rows[num_events // 3 :]
    report_dates = [
        date(2023, 1, 1),
        date(2024, 4, 30),
        date(2024, 5, 1),
        date(9999, 12, 31),
        None,
    ]
    report_dates += [_random_timestamp(rng).date() for _ in range(8)]
    return write_tables(
        folder,
        staged_deal_events=staged_rows,
        raw_deal_events=bronze_rows + rng.choices(bronze_rows, k=num_events // 3),
        deal_topic=map(as_record, pending_rows),
        crm_outbox=[_random_outbox_row(rng, row) for row in staged_rows],
        report_dates=[{"report_date": day} for day in report_dates + report_dates[-2:]],
        events=2 * [_random_user_activity(rng) for _ in range(num_events // 3)],
    )


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp biased toward midnights whole weeks from the end of April, plus jitter."""
    days = 7 * rng.randrange(12) + rng.choice([0, 0, 0, 0, 1, 2, 4, 5, 6])
    return _FIRST_DAY + timedelta(days=days) + rng.choice(_TIMESTAMP_JITTER)


def _random_staged_event(rng: random.Random, index: int, num_events: int) -> dict:
    deal_id = rng.choices(
        ["standing", None, f"d{rng.randrange(num_events // 7 + 1)}"], [5, 1, 9]
    )[0]
    deal_rng = random.Random(str(deal_id))

    def sample_deal_attribute(pool: list) -> object:
        deal_default = deal_rng.choice(pool)
        return deal_default if rng.random() < 0.9 else rng.choice(pool)

    amount = sample_deal_attribute(AMOUNTS)
    return {
        "event_id": rng.choices([f"e{rng.randrange(2 * num_events)}", None], [15, 1])[
            0
        ],
        "deal_id": deal_id,
        "event_type": rng.choice(EVENT_TYPES),
        "deal_owner": sample_deal_attribute(OWNERS),
        "deal_name": sample_deal_attribute(DEAL_NAMES),
        "deal_value": amount and Decimal(amount),
        "old_stage": rng.choice(STAGES),
        "new_stage": rng.choice([sample_deal_attribute(STAGES), rng.choice(STAGES)]),
        "event_timestamp": _random_timestamp(rng) if rng.random() < 0.88 else None,
        "metadata_source": sample_deal_attribute(["web", "app", None]),
        "deal_vertical": sample_deal_attribute(["solar", "solar", "cold", None]),
        "_kafka_partition": index % 3,
        "_kafka_offset": 2**32 - 70 + index // 3,
        "_kafka_timestamp": _random_timestamp(rng),
        "_ingested_at": _FIRST_DAY,
    }


def _random_bronze_row(rng: random.Random, event: dict) -> dict:
    event_time = event["event_timestamp"] or _FIRST_DAY
    timestamps = [
        event_time.astimezone(timezone(timedelta(hours=h))).isoformat()
        for h in (8, 8, -5)
    ]
    timestamps += [
        event_time.replace(tzinfo=None).isoformat() + zone for zone in ("", "Z")
    ]
    metadata = {"source": event["metadata_source"], "vertical": event["deal_vertical"]}
    fields = {
        name: event[name] for name in ("event_id", "deal_id", "event_type", "deal_name")
    } | {
        "owner": rng.choice(8 * [event["deal_owner"]] + [7, True]),
        "deal_value_rm": rng.choice([*WIRE_AMOUNTS, "12.5", "NaN", False]),
        "old_stage": event["old_stage"],
        "new_stage": event["new_stage"],
        "timestamp": rng.choice(
            timestamps if event["event_timestamp"] else INVALID_TIMESTAMPS
        ),
        "metadata": rng.choice(
            6 * [metadata] + [metadata | {"rank": 1}, "web", [1], None]
        ),
    }
    fields |= rng.choice(
        5 * [{}] + [{"Owner": "x"}, {"tags": []}, {"was": {"event_id": "e"}}]
    )
    sampled_fields = rng.sample(
        list(fields.items()), k=len(fields) - rng.choice([0, 0, 0, 1])
    )
    payload = json.dumps(dict(sampled_fields), ensure_ascii=rng.random() < 0.5)
    truncated = payload[: rng.randrange(1, len(payload))]
    key = event["deal_id"]
    return event | {
        "deal_id": rng.choice(7 * [key] + [None, key and key.upper(), "d0 "]),
        "raw_payload": rng.choices(
            [payload, truncated, rng.choice(MALFORMED_PAYLOADS)], [16, 1, 2]
        )[0],
        "topic": "deals",
    }


def _random_outbox_row(rng: random.Random, event: dict) -> dict:
    metadata = {"source": event["metadata_source"], "vertical": event["deal_vertical"]}
    return event | {
        "outbox_id": -3 * event["_kafka_offset"] + event["_kafka_partition"],
        "owner": event["deal_owner"],
        "deal_value_rm": rng.choice([*WIRE_AMOUNTS, math.nan, math.inf, -math.inf]),
        "metadata": rng.choice([metadata, metadata, None]),
    }


def _random_user_activity(rng: random.Random) -> dict:
    return {
        "event_id": rng.randrange(20),
        "ts": rng.choice(9 * [_random_timestamp(rng).replace(tzinfo=None)] + [None]),
        "user_id": rng.choice([1, 1, 1, 2, 3, 4, 5, None]),
        "event_type": rng.choice(["view", "view", "click", "View", None]),
    }
