"""Serve the marts to a dashboard, either live from the warehouse or from a Parquet export."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length

from dealtrail.jobs.concurrency import run_concurrently
from dealtrail.plans import dashboard
from dealtrail.sources.paths import SharedPath
from dealtrail.sources.scratch import ScratchDir
from dealtrail.sources.warehouse import MissingTableError, Warehouse
from dealtrail.tables import FORECAST, FUNNEL, MARTS, REPS, VELOCITY, gold
from dealtrail.vocabulary import FUNNEL_STAGES

logger = logging.getLogger(__name__)

# The columns that the dashboard reads from each mart. The first column is the row label.
MART_COLUMNS = {
    FUNNEL: ("stage", "deal_entered", "next_stage_entered", "conversion_rate"),
    VELOCITY: (
        "stage",
        "deal_count",
        "avg_days",
        "median_days",
        "min_days",
        "max_days",
        "is_bottleneck",
    ),
    REPS: (
        "deal_owner",
        "total_deals",
        "won_deals",
        "win_rate",
        "total_value",
        "won_value",
        "lost_value",
        "open_value",
        "avg_deal_value",
    ),
    FORECAST: (
        "deal_stage",
        "deal_count",
        "total_value",
        "win_probability",
        "weighted_value",
    ),
}

# The file names that the dashboard expects for exported marts.
EXPORT_FILES = {
    FUNNEL: "gold_conversion_funnel.parquet",
    VELOCITY: "gold_pipeline_velocity.parquet",
    REPS: "gold_rep_performance.parquet",
    FORECAST: "gold_revenue_forecast.parquet",
}

# Unknown stage names are listed in the error message only if their total size is within this limit.
_MAX_MESSAGE_BYTES = 1 << 16


class MartSource(Protocol):
    def read(self, mart: str) -> DataFrame:
        """Read a mart as stored."""


@dataclass(frozen=True)
class LiveMarts:
    warehouse: Warehouse

    def read(self, mart: str) -> DataFrame:
        return self.warehouse.read(gold(mart))


@dataclass(frozen=True)
class ExportedMarts:
    """A folder with one Parquet file per mart, using fixed file names for external readers."""

    folder: SharedPath

    def dataset(self, mart: str) -> SharedPath:
        return self.folder / EXPORT_FILES[mart]

    def read(self, mart: str) -> DataFrame:
        if not self.dataset(mart).exists():
            raise MissingTableError(f"{self.folder} holds no export of {mart}")
        return self.folder.spark.read.parquet(self.dataset(mart).uri)

    def replace(self, mart: str, df: DataFrame) -> DataFrame:
        """Overwrite a mart's export. One file is enough, as marts have one row per stage or owner.

        The file is staged in scratch space first, so a failed job leaves the last export intact.
        """
        with ScratchDir(self.folder.spark) as scratch:
            df.repartition(1).write.parquet((scratch.folder / mart).uri)
            (part_file,) = scratch.folder.glob(f"{mart}/part-*")
            self.dataset(mart).write_from(part_file)
        return self.folder.spark.read.schema(df.schema).parquet(self.dataset(mart).uri)


@dataclass(frozen=True)
class ExportSize:
    rows: int
    size_bytes: int


class UnknownStageError(ValueError):
    """Raised when a mart contains unknown stages, which the dashboard would silently drop.

    `stages` has one row per unknown stage, and `count` is the number of unknown stages.
    """

    def __init__(self, mart: str, stages: DataFrame):
        self.stages = stages.toDF("stage").distinct()
        self.count, size_bytes = self.stages.agg(
            count("*"), F.sum(octet_length("stage"))
        ).first()
        names = "too many to print; all are in this error's `stages`"
        if size_bytes <= _MAX_MESSAGE_BYTES:
            names = sorted(row.stage for row in self.stages.collect())
        super().__init__(f"{mart} holds {self.count} unknown stages: {names}")


def export_marts(
    marts: Mapping[str, DataFrame], export: ExportedMarts
) -> dict[str, ExportSize]:
    """Export the four marts with decimals cast to doubles, overwriting any previous export."""

    def export_mart(mart: str) -> ExportSize:
        exported_df = export.replace(
            mart, dashboard.cast_decimals_to_double(marts[mart])
        )
        size = ExportSize(exported_df.count(), export.dataset(mart).size())
        logger.info("Exported %s: %d rows, %d bytes", mart, size.rows, size.size_bytes)
        return size

    return run_concurrently(export.folder.spark, export_mart, MARTS)


def load_mart(source: MartSource, mart: str) -> DataFrame:
    """Load a mart's dashboard columns, cast decimals to doubles, and add and sort by `sort_position`.

    Fails fast on a missing column or an unknown stage, before the data reaches a chart.
    """
    df = source.read(mart).select(*MART_COLUMNS[mart])
    if mart == REPS:
        ranked_df = dashboard.add_owner_sort_position(df)
    else:
        stage_col = MART_COLUMNS[mart][0]
        unknown_stages = df.where(is_unknown_stage(mart)).select(stage_col)
        if not unknown_stages.isEmpty():
            raise UnknownStageError(mart, unknown_stages)
        ranked_df = dashboard.add_stage_sort_position(df, stage_col)
    return dashboard.cast_decimals_to_double(ranked_df).orderBy("sort_position")


def load_dashboard(source: MartSource) -> dict[str, DataFrame]:
    """Load the data for every dashboard panel, keyed by panel title."""
    funnel, velocity, reps, forecast = (load_mart(source, mart) for mart in MARTS)
    return {
        "Headline figures": dashboard.compute_headline_kpis(reps, forecast),
        "Callouts": dashboard.compute_callouts(funnel, velocity, reps, forecast),
        "Funnel": funnel,
        "Time in stage": velocity,
        "Forecast": forecast,
        "Leaderboard": dashboard.build_leaderboard(source.read(REPS)).orderBy(
            "sort_position"
        ),
    }


def is_unknown_stage(mart: str) -> Column:
    """Return a predicate for stages outside the funnel. False for null stages and the reps mart."""
    if mart == REPS:
        return lit(False)
    return col(MART_COLUMNS[mart][0]).isin(*FUNNEL_STAGES).eqNullSafe(False)
