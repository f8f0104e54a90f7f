"""Build, validate and reconcile the gold tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count_distinct, lit

from dealtrail.functions.numbers import MONEY_TYPE, row_count
from dealtrail.jobs.concurrency import run_concurrently
from dealtrail.operators.drift import find_drifted_keys
from dealtrail.operators.joins import union_by_name
from dealtrail.operators.skew import RowCounts
from dealtrail.plans import history, marts
from dealtrail.plans.quality import CHECKED_MODELS, build_quality_report
from dealtrail.sources.scratch import materialize
from dealtrail.sources.warehouse import Warehouse
from dealtrail.tables import (
    DIMENSION,
    FORECAST,
    FUNNEL,
    MARTS,
    QUALITY_REPORT,
    REPS,
    SNAPSHOT,
    TRANSITIONS,
    VELOCITY,
    gold,
)

logger = logging.getLogger(__name__)

# The key column and measure column used to reconcile each table.
CONTROL_COLUMNS = {
    "bronze": ("deal_id", None),
    "silver": ("deal_id", "deal_value_rm"),
    DIMENSION: ("deal_id", "deal_value"),
    TRANSITIONS: ("deal_id", "deal_value"),
    SNAPSHOT: ("deal_id", "deal_value"),
    FUNNEL: ("stage", "deal_entered"),
    VELOCITY: ("stage", "deal_count"),
    REPS: ("deal_owner", "total_value"),
    FORECAST: ("deal_stage", "weighted_value"),
}


@dataclass(frozen=True)
class QualityCheckResult:
    """The persisted quality report and the names of failed checks, as `model.column.rule`."""

    report: DataFrame
    failed_checks: list[str]

    @property
    def passed(self) -> bool:
        return not self.failed_checks


def build_gold(
    events_df: DataFrame,
    warehouse: Warehouse,
    as_of: date | None,
    row_counts: RowCounts | None = None,
) -> dict[str, DataFrame]:
    """Rebuild the gold tables from staged events and return the stored tables by model name.

    The dimension and transitions are written first, then the downstream models are built from them
    concurrently. The daily snapshot runs up to `as_of` and is skipped if that is None. Pass
    precomputed `row_counts` to avoid an extra scan of the events.
    """
    base_models = _build_base_models(events_df, row_counts)
    pending_writes = run_concurrently(
        warehouse.spark,
        lambda name: warehouse.draft(gold(name), base_models[name]),
        base_models,
    )
    published = {
        name: warehouse.publish(pending) for name, pending in pending_writes.items()
    }
    return published | write_models(
        _build_dependent_models(events_df, published, as_of), warehouse
    )


def audit_drift(events_df: DataFrame, warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return, per model, the deals, stages and owners whose stored rows differ from a rebuild.

    Does not modify the stored tables.
    """
    base_models = {
        name: materialize(df) for name, df in _build_base_models(events_df).items()
    }
    rebuilt_models = base_models | _build_dependent_models(
        events_df, base_models, as_of
    )

    def find_model_drift(
        name: str, candidate_keys_df: DataFrame | None = None
    ) -> DataFrame:
        stored_df = warehouse.read(gold(name))
        key = CONTROL_COLUMNS[name][0]
        drifted_keys_df = find_drifted_keys(
            stored_df,
            rebuilt_models[name],
            key,
            candidate_keys_df,
            checksums=name not in MARTS,
        )
        return drifted_keys_df.select(lit(name).alias("model_name"), "*")

    # The snapshot, by far the largest table, derives from the dimension and inherits its drift.
    dimension_drift_df = materialize(find_model_drift(DIMENSION))
    drift_by_model = run_concurrently(
        warehouse.spark,
        lambda name: find_model_drift(
            name, dimension_drift_df if name == SNAPSHOT else None
        ),
        [name for name in rebuilt_models if name != DIMENSION],
    )
    return union_by_name([dimension_drift_df, *drift_by_model.values()])


def write_models(
    models: Mapping[str, DataFrame], warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite gold tables concurrently. The models must not depend on each other."""
    return run_concurrently(
        warehouse.spark,
        lambda name: warehouse.replace(gold(name), models[name]),
        models,
    )


def check_gold(warehouse: Warehouse) -> QualityCheckResult:
    """Run all quality checks on the gold tables without failing fast, and persist the report."""
    return check_models(
        {name: warehouse.read(gold(name)) for name in CHECKED_MODELS}, warehouse
    )


def check_models(
    models: Mapping[str, DataFrame], warehouse: Warehouse
) -> QualityCheckResult:
    """Like `check_gold`, but for the given models, regardless of where they are stored."""
    report_df = warehouse.replace(QUALITY_REPORT, build_quality_report(models))
    check_name = concat_ws(".", "model_name", "column_name", "rule_name")
    failed_checks = sorted(
        row[0] for row in report_df.where("NOT passed").select(check_name).collect()
    )
    if failed_checks:
        logger.error(
            "%d gold checks failed: %s", len(failed_checks), ", ".join(failed_checks)
        )
    return QualityCheckResult(report_df, failed_checks)


def compute_control_totals(
    tables: Mapping[str, DataFrame],
    extra_aggregates: Mapping[str, Sequence[Column]] | None = None,
) -> DataFrame:
    """Compute each table's row count, distinct key count and measure total to reconcile builds.

    A table's `extra_aggregates` are computed in the same scan and are null for the other tables.
    """

    def compute_table_totals(name: str) -> DataFrame:
        key, measure = CONTROL_COLUMNS[name]
        return tables[name].agg(
            lit(name).alias("model_name"),
            row_count().alias("row_count"),
            count_distinct(key).alias("distinct_keys"),
            (F.sum(measure) if measure else lit(None))
            .cast(MONEY_TYPE)
            .alias("measure_total"),
            *(extra_aggregates or {}).get(name, ()),
        )

    return union_by_name(map(compute_table_totals, tables))


def _build_base_models(
    events_df: DataFrame, row_counts: RowCounts | None = None
) -> dict[str, DataFrame]:
    dimension_df, transitions_df = history.build_dimension_and_transitions(
        events_df, row_counts
    )
    return {DIMENSION: dimension_df, TRANSITIONS: transitions_df}


def _build_dependent_models(
    events_df: DataFrame, base_models: Mapping[str, DataFrame], as_of: date | None
) -> dict[str, DataFrame]:
    models = marts.all_marts(
        events_df, base_models[DIMENSION], base_models[TRANSITIONS]
    )
    if as_of is not None:
        models[SNAPSHOT] = history.build_daily_snapshot(base_models[DIMENSION], as_of)
    return models
