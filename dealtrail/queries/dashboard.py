"""Dashboard metrics, and queries that export and load the underlying marts."""

from datetime import UTC, datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dealtrail.jobs import serving
from dealtrail.jobs.concurrency import run_concurrently
from dealtrail.jobs.gold import write_models
from dealtrail.operators.joins import union_by_name
from dealtrail.plans import dashboard, marts
from dealtrail.plans.events import filter_arrived_before
from dealtrail.queries.shared import (
    materialize_current_versions,
    load_dimension,
    build_marts_from_events,
)
from dealtrail.sources import inputs
from dealtrail.sources.scratch import materialize, create_scratch_dir
from dealtrail.sources.warehouse import Warehouse
from dealtrail.tables import FORECAST, FUNNEL, MARTS, REPS, VELOCITY

# The main metric plotted in each mart's chart.
PRIMARY_METRICS = {
    FUNNEL: "conversion_rate",
    VELOCITY: "median_days",
    REPS: "won_value",
    FORECAST: "weighted_value",
}


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs: deals, wins, overall win rate, and weighted and open value."""
    current_df = materialize_current_versions(load_dimension(spark, data_dir))
    return dashboard.compute_headline_kpis(
        marts.rep_performance(current_df), marts.revenue_forecast(current_df)
    )


def dashboard_callouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest funnel drop-off, the bottleneck count and the forecast's deal coverage."""
    mart_dfs = build_marts_from_events(inputs.read_staged_events(spark, data_dir))
    return dashboard.compute_callouts(
        mart_dfs[FUNNEL], mart_dfs[VELOCITY], mart_dfs[REPS], mart_dfs[FORECAST]
    )


def rep_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all owners by won value, with their leaderboard metrics."""
    return dashboard.build_leaderboard(
        materialize(marts.rep_performance(load_dimension(spark, data_dir)))
    )


def open_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast for open deals, with the gap between unweighted and weighted value."""
    return dashboard.compute_open_forecast(
        marts.revenue_forecast(load_dimension(spark, data_dir))
    )


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the marts to Parquet and return the exported measures in long format."""
    exported_marts = serving.ExportedMarts(create_scratch_dir(spark) / "marts")
    export_stats = serving.export_marts(
        build_marts_from_events(inputs.read_staged_events(spark, data_dir)),
        exported_marts,
    )

    def unpivot_measures(mart: str) -> DataFrame:
        label_col, *measures = serving.MART_COLUMNS[mart]
        wide_df = exported_marts.read(mart).select(
            lit(mart).alias("mart"),
            col(label_col).alias("row_label"),
            *(col(measure).cast("double") for measure in measures),
        )
        long_df = wide_df.unpivot(
            ["mart", "row_label"], measures, "measure_name", "measure_value"
        )
        return long_df.withColumn(
            "mart_rows", lit(export_stats[mart].rows).cast("bigint")
        )

    return union_by_name(map(unpivot_measures, MARTS))


def offline_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    first_export_at: datetime = datetime(2024, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Export the marts twice to the same directory, computing metrics from the files each time.

    The first export covers events that arrived before `first_export_at`, and the second covers all.
    """
    events_df = inputs.read_staged_events(spark, data_dir)
    exported_marts = serving.ExportedMarts(create_scratch_dir(spark) / "marts")
    count_names = ("funnel_rows", "velocity_rows", "rep_rows", "forecast_rows")

    def export_and_summarize(export_number: int, source_df: DataFrame) -> DataFrame:
        export_stats = serving.export_marts(
            build_marts_from_events(source_df), exported_marts
        )
        row_counts = [lit(export_stats[mart].rows).cast("bigint") for mart in MARTS]
        return materialize(
            dashboard.summary(*map(exported_marts.read, MARTS)).select(
                lit(export_number).alias("export_number"),
                *(
                    count.alias(name)
                    for count, name in zip(row_counts, count_names, strict=True)
                ),
                "*",
            )
        )

    return union_by_name(
        [
            export_and_summarize(1, filter_arrived_before(events_df, first_export_at)),
            export_and_summarize(2, events_df),
        ]
    )


def serve_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each mart from the live warehouse and from an export.

    Returns served rows with their sort position, and rows of rejected marts with `served` false.
    """
    warehouse = Warehouse.temporary(spark)
    exported_marts = serving.ExportedMarts(create_scratch_dir(spark) / "marts")
    mart_dfs = build_marts_from_events(inputs.read_staged_events(spark, data_dir))
    serving.export_marts(write_models(mart_dfs, warehouse), exported_marts)
    sources = {"live": serving.LiveMarts(warehouse), "snapshot": exported_marts}

    def load_with_status(request: tuple[str, str]) -> DataFrame:
        source_name, mart = request
        try:
            mart_df = serving.load_mart(sources[source_name], mart)
            is_served, sort_position, metric = (
                True,
                col("sort_position"),
                col(PRIMARY_METRICS[mart]),
            )
        except serving.UnknownStageError:
            mart_df = sources[source_name].read(mart)
            is_served, sort_position, metric = False, lit(None), lit(None)
        return mart_df.select(
            lit(source_name).alias("origin"),
            lit(mart).alias("mart"),
            col(serving.MART_COLUMNS[mart][0]).alias("row_label"),
            serving.is_unknown_stage(mart).alias("is_unknown_stage"),
            lit(is_served).alias("served"),
            sort_position.cast("bigint").alias("sort_position"),
            metric.cast("double").alias("main_value"),
        )

    return union_by_name(
        run_concurrently(spark, load_with_status, product(sources, MARTS)).values()
    )
