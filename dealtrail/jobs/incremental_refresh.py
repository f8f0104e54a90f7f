"""Incremental refresh for feeds too large to rebuild: parse new records and write only changes."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from dealtrail.jobs.gold import check_models, write_models
from dealtrail.jobs.incremental import (
    IncrementalDimension,
    IncrementalSilver,
    IncrementalSnapshot,
    IncrementalTransitions,
    merge_history,
)
from dealtrail.jobs.ingest import ingest
from dealtrail.jobs.refresh import RefreshResult
from dealtrail.jobs.silver import GateResult
from dealtrail.plans.marts import all_marts
from dealtrail.plans.quality import CHECKED_MODELS
from dealtrail.plans.silver import to_staging
from dealtrail.sources.frames import create_literal_df
from dealtrail.sources.lease import exclusive_run
from dealtrail.sources.plain_table import AtomicTable
from dealtrail.sources.topics import Topic
from dealtrail.sources.warehouse import Warehouse
from dealtrail.tables import (
    BRONZE,
    DIMENSION,
    INCREMENTAL_FOLDER,
    MARTS,
    SNAPSHOT,
    TRANSITIONS,
    gold,
)

logger = logging.getLogger(__name__)


class IncrementalRefresh:
    """Incrementally maintains silver and the three history tables, matching a full rebuild.

    Read those four tables through this object. Bronze, the marts and the quality report are
    regular warehouse tables.
    """

    def __init__(self, warehouse: Warehouse):
        folder = warehouse.root / INCREMENTAL_FOLDER
        self.warehouse = warehouse
        self.silver = IncrementalSilver(folder / "deal_events")
        self.dimension = IncrementalDimension(folder / DIMENSION)
        self.transitions = IncrementalTransitions(folder / TRANSITIONS)
        self.snapshot = IncrementalSnapshot(folder / SNAPSHOT)
        self._progress = AtomicTable(folder / "progress", "merged_through_load int")
        self._stale_deals = AtomicTable(folder / "stale_deals", "deal_id string")

    def run(self, topic: Topic, as_of: date) -> RefreshResult:
        """Ingest, merge and validate silver, update history, then rebuild and check the marts.

        If gold is already up to date, it is checked without being rewritten. A run that fails at
        any step can be retried by calling this again.
        """
        with exclusive_run(self.warehouse.root):
            bronze = ingest(topic, self.warehouse)
            self._merge_new_loads()
            gate_result = GateResult.of(bronze, self.silver.read())
            if not gate_result.passed:
                logger.error("Silver failed the gate: %s", gate_result.failed_rules)
                return RefreshResult(gate_result, quality=None)

            self._update_gold(as_of)
            models = {name: self.read(name) for name in CHECKED_MODELS}
            return RefreshResult(gate_result, check_models(models, self.warehouse))

    def read(self, model: str) -> DataFrame:
        """Read a gold table as of the last run."""
        tables = {
            DIMENSION: self.dimension,
            TRANSITIONS: self.transitions,
            SNAPSHOT: self.snapshot,
        }
        return (
            tables[model].read()
            if model in tables
            else self.warehouse.read(gold(model))
        )

    def compact(self) -> None:
        """Compact the upsert tables to speed up reads. Call this between runs."""
        with exclusive_run(self.warehouse.root):
            for model in (self.silver, self.dimension, self.transitions):
                model.table.compact()

    def _merge_new_loads(self) -> None:
        last_merged = (
            self._progress.read().agg(F.max("merged_through_load")).first()[0] or 0
        )
        last_ingested = self.warehouse.last_load(BRONZE)
        if last_ingested == last_merged:
            return
        increment = self.warehouse.read_loads(
            BRONZE, after=last_merged, through=last_ingested
        )
        logger.info(
            "Merged %d events into silver",
            self.silver.merge(increment, self._stale_deals),
        )
        progress = create_literal_df(
            self.warehouse.spark, [(last_ingested,)], self._progress.schema
        )
        self._progress.replace(progress)

    def _update_gold(self, as_of: date) -> None:
        """Update gold. Deals remain marked stale until every gold table reflects their changes."""
        stale_deals = self._stale_deals.read()
        events = to_staging(self.silver.read())
        if not stale_deals.isEmpty():
            change_counts = merge_history(
                self.dimension, self.transitions, stale_deals, events
            )
            logger.info("Changed %d versions and %d transitions", *change_counts)
        elif self._stale_deals.was_replaced_for(self._gold_state(as_of)):
            return
        dimension = self.dimension.read()
        transitions = self.transitions.read()
        self.snapshot.update(dimension, as_of)
        write_models(all_marts(events, dimension, transitions), self.warehouse)
        self._stale_deals.replace_once(
            stale_deals.where(lit(False)), self._gold_state(as_of)
        )

    def _gold_state(self, as_of: date) -> str:
        """Return a version label that changes with `as_of` and on any snapshot or mart write."""
        mart_loads = [self.warehouse.last_load(gold(name)) for name in MARTS]
        return "_".join(
            map(str, [as_of, self.snapshot.updates.last_number(), *mart_loads])
        )
