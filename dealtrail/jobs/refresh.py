"""Hourly full refresh: ingest bronze, clean and validate silver, then build and check gold."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from dealtrail.jobs.gold import QualityCheckResult, build_gold, check_gold
from dealtrail.jobs.ingest import ingest
from dealtrail.jobs.silver import (
    GateResult,
    SilverGateError,
    publish_staging_view,
    rebuild_silver,
)
from dealtrail.operators.skew import RowCounts
from dealtrail.plans.history import build_deal_dimension
from dealtrail.plans.silver import clean_events
from dealtrail.sources.lease import exclusive_run
from dealtrail.sources.topics import Topic
from dealtrail.sources.warehouse import Warehouse
from dealtrail.tables import DIMENSION, SILVER, gold

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The result of a refresh. `quality` is None if the gate failed, since gold was not built."""

    gate: GateResult
    quality: QualityCheckResult | None

    @property
    def failures(self) -> list[str]:
        """The failed gate rules or, if the gate passed, the failed quality checks."""
        return (
            self.quality.failed_checks
            if self.quality
            else self.gate.failed_rules.split(",")
        )

    @property
    def succeeded(self) -> bool:
        return not self.failures


def refresh(topic: Topic, warehouse: Warehouse, as_of: date) -> RefreshResult:
    """Ingest new records and rebuild all tables from bronze under an exclusive lease.

    A run that fails at any step can be retried by calling this again with the same arguments.
    """
    with exclusive_run(warehouse.root):
        return _rebuild(ingest(topic, warehouse), warehouse, as_of)


def refresh_from_bronze(
    bronze: DataFrame, warehouse: Warehouse, as_of: date
) -> RefreshResult:
    """Like `refresh`, but for an externally maintained bronze table."""
    with exclusive_run(warehouse.root):
        return _rebuild(bronze, warehouse, as_of)


def repair_history(bronze: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild only silver and the deal dimension to incorporate late-arriving events."""
    with exclusive_run(warehouse.root):
        warehouse.replace(SILVER, clean_events(bronze))
        return warehouse.replace(
            gold(DIMENSION), build_deal_dimension(publish_staging_view(warehouse))
        )


def _rebuild(bronze: DataFrame, warehouse: Warehouse, as_of: date) -> RefreshResult:
    try:
        gate_result = rebuild_silver(bronze, warehouse)
    except SilverGateError as error:
        logger.error("%s; the stored silver and gold tables stay in service", error)
        return RefreshResult(error.verdict, quality=None)
    build_gold(
        publish_staging_view(warehouse),
        warehouse,
        as_of,
        RowCounts(gate_result.silver_rows),
    )
    return RefreshResult(gate_result, check_gold(warehouse))
