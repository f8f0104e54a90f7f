"""Silver jobs: rebuild with a quality gate, or split events into valid and quarantine tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from dealtrail.plans import silver
from dealtrail.sources.scratch import ScratchDir, materialize
from dealtrail.sources.warehouse import Warehouse
from dealtrail.tables import QUARANTINE, SILVER, STAGING_VIEW, VALID_EVENTS

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class GateResult:
    """The quality gate result, collected from the single row of `plans.silver.gate`."""

    bronze_rows: int
    silver_rows: int
    deduped_rows: int
    duplicate_event_ids: int
    failed_rules: str
    passed: bool

    @classmethod
    def of(cls, bronze: DataFrame, candidate: DataFrame) -> GateResult:
        return cls(**silver.gate(bronze, candidate).first().asDict())


class SilverGateError(RuntimeError):
    """Raised when a rebuilt silver table fails the quality gate and must not feed gold."""

    def __init__(self, gate_result: GateResult):
        super().__init__(f"Silver failed the gate: {gate_result.failed_rules}")
        self.verdict = gate_result


def rebuild_silver(bronze: DataFrame, warehouse: Warehouse) -> GateResult:
    """Rebuild silver from the full bronze table, or raise `SilverGateError`.

    Uses write-audit-publish: the new table is written, validated as stored, and only then
    published. A table that fails the quality gate never replaces the last good version.
    """
    draft = warehouse.draft(SILVER, silver.clean_events(bronze))
    gate_result = GateResult.of(bronze, draft.rows)
    logger.info("Rebuilt silver: %s", gate_result)
    if not gate_result.passed:
        raise SilverGateError(gate_result)
    warehouse.publish(draft)
    return gate_result


def publish_staging_view(warehouse: Warehouse) -> DataFrame:
    """Publish a view of the silver table with business column names, and read it back by name."""
    return warehouse.publish_view(STAGING_VIEW, silver.staging_columns(), SILVER)


def split_quarantine(
    bronze: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Split bronze into valid and quarantined events, replace both tables, and return them."""
    is_valid = size("reasons") == 0
    with ScratchDir(warehouse.spark) as scratch:
        events = scratch.materialize(silver.classify_events(bronze))
        valid = warehouse.draft(
            VALID_EVENTS, events.where(is_valid).select(*silver.SILVER_COLUMNS)
        )
        rejected = warehouse.draft(QUARANTINE, events.where(~is_valid))
    return warehouse.publish(valid), warehouse.publish(rejected)


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Repair quarantined events, move the valid ones to the valid table, and return all of them.

    The valid table is only appended to, once per version of the quarantine table, so a partially
    failed replay is safe to retry. Nothing is written if there is nothing to repair.
    """
    quarantine = warehouse.read(QUARANTINE)
    repaired_df = materialize(silver.repair_quarantined(quarantine))
    if not repaired_df.where("is_changed").isEmpty():
        is_valid = size("reasons") == 0
        valid_df = repaired_df.where(is_valid).select(*silver.SILVER_COLUMNS)
        warehouse.append(
            VALID_EVENTS, valid_df, f"released-{warehouse.last_load(QUARANTINE)}"
        )
        warehouse.replace(
            QUARANTINE, repaired_df.where(~is_valid).select(quarantine.columns)
        )
    return repaired_df
