"""Helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from dealtrail.plans import history, marts
from dealtrail.sources import inputs
from dealtrail.sources.scratch import materialize
from dealtrail.sources.warehouse import Warehouse
from dealtrail.tables import gold


def load_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.build_deal_dimension(inputs.read_staged_events(spark, data_dir))


def load_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.stage_transitions(inputs.read_staged_events(spark, data_dir))


def materialize_current_versions(dimension_df: DataFrame) -> DataFrame:
    """Materialize current versions once, with the columns the owner and forecast marts need."""
    required_columns = [
        "deal_id",
        "deal_owner",
        "deal_stage",
        "deal_value",
        "is_current",
    ]
    return materialize(
        history.filter_current_versions(dimension_df).select(*required_columns)
    )


def build_marts_from_events(events_df: DataFrame) -> dict[str, DataFrame]:
    dimension_df, transitions_df = history.build_dimension_and_transitions(events_df)
    return marts.all_marts(
        events_df, materialize_current_versions(dimension_df), transitions_df
    )


def write_and_read_back(model: str, df: DataFrame) -> DataFrame:
    """Overwrite a gold table in a temporary warehouse and read it back by name."""
    return Warehouse.temporary(df.sparkSession).replace(gold(model), df)
