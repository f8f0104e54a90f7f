"""Data quality checks on the gold tables, and diagnostic queries for debugging failed checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from dealtrail.functions.stages import is_creation
from dealtrail.operators.checks import (
    Check,
    accepted_range,
    accepted_values,
    count_failures,
    not_null,
    find_orphan_rows,
    unique,
)
from dealtrail.operators.joins import union_by_name
from dealtrail.operators.skew import salted_join
from dealtrail.operators.timeline import previous
from dealtrail.plans.events import build_deal_timeline, filter_valid_events
from dealtrail.plans.history import filter_current_versions
from dealtrail.plans.marts import conversion_funnel
from dealtrail.schemas import TOPIC_POSITION
from dealtrail.tables import (
    DIMENSION,
    FORECAST,
    FUNNEL,
    MARTS,
    REPS,
    TRANSITIONS,
    VELOCITY,
)
from dealtrail.vocabulary import (
    ALL_STAGES,
    TERMINAL_STAGES,
    FUNNEL_STAGES,
    LOST,
    UNFINISHED_STAGES,
)

CHECKED_MODELS = (DIMENSION, TRANSITIONS, *MARTS)

# Non-nullable columns, by model.
REQUIRED_COLUMNS = {
    DIMENSION: (
        "deal_surrogate_key",
        "deal_id",
        "deal_stage",
        "deal_value",
        "is_current",
    ),
    TRANSITIONS: ("deal_id", "from_stage", "to_stage", "hours_in_stage"),
    FUNNEL: ("stage",),
    VELOCITY: ("stage",),
    REPS: ("deal_owner",),
    FORECAST: ("deal_stage",),
}

# Primary key column, by model.
KEY_COLUMNS = {
    DIMENSION: "deal_surrogate_key",
    FUNNEL: "stage",
    VELOCITY: "stage",
    REPS: "deal_owner",
    FORECAST: "deal_stage",
}

# Accepted values for each stage column. No deal should transition out of a terminal stage.
ACCEPTED_STAGES = {
    (DIMENSION, "deal_stage"): ALL_STAGES,
    (TRANSITIONS, "from_stage"): UNFINISHED_STAGES,
    (TRANSITIONS, "to_stage"): ALL_STAGES,
    (FUNNEL, "stage"): FUNNEL_STAGES,
    (VELOCITY, "stage"): FUNNEL_STAGES,
}

_DEAL_COUNTS = "deal_tallies"
_FUNNEL_INCREASE_CONDITION = "next_stage_entered > deal_entered"
_VALUE_SUM_EXPR = "won_value + lost_value + open_value"
_INVALID_CURRENT_COUNT_CONDITION = "versions > 0 AND current_rows != 1"


def build_gold_checks() -> list[Check]:
    """Return all 29 data quality checks for the gold tables."""

    def build_deal_check(
        model: str, rule: str, condition: str, weight: str | None = None
    ) -> Check:
        return Check(
            model, "deal_id", rule, expr(condition), weight, source=_DEAL_COUNTS
        )

    return [
        *(
            not_null(model, name)
            for model, names in REQUIRED_COLUMNS.items()
            for name in names
        ),
        *_unique_key_checks(),
        *_accepted_stage_checks(),
        _positive_amount_check(),
        build_deal_check(DIMENSION, "one_current", _INVALID_CURRENT_COUNT_CONDITION),
        build_deal_check(
            DIMENSION, "lost_transition", "deal_id IS NULL OR losses = 0", "lost_rows"
        ),
        build_deal_check(
            TRANSITIONS,
            "relationships",
            "deal_id IS NOT NULL AND versions = 0",
            "moves",
        ),
        Check(FUNNEL, "stage", "never_grows", expr(_FUNNEL_INCREASE_CONDITION)),
        Check(
            REPS,
            "deal_owner",
            "buckets_add_up",
            expr(f"{_VALUE_SUM_EXPR} != total_value"),
        ),
    ]


def build_quality_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check on the stored gold models.

    The three per-deal checks share a single shuffle.
    """
    combined_df = union_by_name(
        [
            models[DIMENSION].withColumn("is_version", lit(True)),
            models[TRANSITIONS].withColumn("is_version", lit(False)),
        ]
    )
    deal_counts_df = combined_df.groupBy("deal_id").agg(
        count_if("is_version").alias("versions"),
        count_if("is_current").alias("current_rows"),
        count_if(col("is_current") & _is_lost("deal_stage")).alias("lost_rows"),
        count_if(~col("is_version")).alias("moves"),
        count_if(_is_lost("to_stage")).alias("losses"),
    )
    return count_failures({**models, _DEAL_COUNTS: deal_counts_df}, build_gold_checks())


def find_missing_values(
    dimension_df: DataFrame, transitions_df: DataFrame
) -> DataFrame:
    """Return one row for each null in a required column of the dimension or transitions."""

    def find_nulls(model: str, df: DataFrame, timestamp_col: str) -> DataFrame:
        null_columns = [
            when(isnull(column), column) for column in REQUIRED_COLUMNS[model]
        ]
        return df.where(coalesce(*null_columns).isNotNull()).select(
            lit(model).alias("model_name"),
            explode(array_compact(array(*null_columns))).alias("column_name"),
            "deal_id",
            col(timestamp_col).alias("row_time"),
        )

    dimension_nulls_df = find_nulls(DIMENSION, dimension_df, "valid_from")
    return dimension_nulls_df.unionByName(
        find_nulls(TRANSITIONS, transitions_df, "transitioned_at")
    )


def find_invalid_stages(
    dimension_df: DataFrame, transitions_df: DataFrame
) -> DataFrame:
    """Return the stage names in gold models that are not accepted values, with row counts.

    This does not require building the marts: the velocity mart has one row per distinct
    `from_stage`, and the funnel only ever contains accepted stages.
    """
    source_columns = {(VELOCITY, "stage"): "from_stage"}

    def find_invalid_values(df: DataFrame, *models: str) -> DataFrame:
        check_structs = [
            struct(
                lit(model).alias("model_name"),
                lit(column).alias("column_name"),
                (stage := col(source_columns.get((model, column), column))).alias(
                    "bad_value"
                ),
                stage.isin(*accepted_stages).alias("is_accepted"),
            )
            for (model, column), accepted_stages in ACCEPTED_STAGES.items()
            if model in models
        ]
        return df.select(inline(array(*check_structs))).where("NOT is_accepted")

    invalid_df = find_invalid_values(dimension_df, DIMENSION).union(
        find_invalid_values(transitions_df, TRANSITIONS, VELOCITY)
    )
    count_expr = when(col("model_name") == VELOCITY, 1).otherwise(count("*"))
    return invalid_df.groupBy("model_name", "column_name", "bad_value").agg(
        count_expr.alias("row_count")
    )


def find_duplicate_keys(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate primary keys in each gold model, with counts."""
    return union_by_name(
        check.offenders(models[check.model]).select(
            lit(check.model).alias("model_name"),
            lit(check.column).alias("column_name"),
            "*",
        )
        for check in _unique_key_checks()
    )


def find_non_positive_amounts(dimension_df: DataFrame) -> DataFrame:
    return _positive_amount_check().offenders(dimension_df)


def find_current_row_violations(dimension_df: DataFrame) -> DataFrame:
    deal_counts_df = dimension_df.groupBy("deal_id").agg(
        count_if("is_current").alias("current_rows"), count("*").alias("versions")
    )
    return deal_counts_df.where(_INVALID_CURRENT_COUNT_CONDITION)


def filter_lost_versions(dimension_df: DataFrame) -> DataFrame:
    """Return the current versions of lost deals."""
    lost_df = filter_current_versions(dimension_df).where(_is_lost("deal_stage"))
    return lost_df.select("deal_id", "deal_owner", "deal_value", "valid_from")


def find_missing_loss_transitions(
    lost_df: DataFrame, transitions_df: DataFrame
) -> DataFrame:
    """Return the rows from `filter_lost_versions` whose deal has no transition to Lost."""
    lost_ids_df = (
        transitions_df.where(_is_lost("to_stage")).select("deal_id").distinct()
    )
    return salted_join(
        lost_df, lost_ids_df, ["deal_id"], "left_anti", nulls_match=False
    )


def find_orphan_transitions(
    transitions_df: DataFrame, dimension_df: DataFrame
) -> DataFrame:
    """Return the transitions whose `deal_id` has no match in the dimension."""
    fact_df = transitions_df.select(
        "deal_id", "from_stage", "to_stage", "transitioned_at"
    )
    return find_orphan_rows(fact_df, "deal_id", dimension_df, "deal_id")


def find_funnel_increases(events_df: DataFrame) -> DataFrame:
    """Return the funnel stages whose next stage has more deals, overall and per vertical."""
    overall_df = conversion_funnel(events_df).withColumn("is_overall", lit(True))
    by_vertical_df = conversion_funnel(events_df, ["deal_vertical"]).withColumn(
        "is_overall", lit(False)
    )
    increases_df = union_by_name([overall_df, by_vertical_df]).where(
        _FUNNEL_INCREASE_CONDITION
    )
    return increases_df.select(
        "is_overall", "deal_vertical", "stage", "deal_entered", "next_stage_entered"
    )


def find_owner_total_mismatches(reps_df: DataFrame) -> DataFrame:
    """Return the owners whose won, lost and open values do not sum to their total."""
    totals_df = reps_df.selectExpr(
        "deal_owner", "total_value", f"{_VALUE_SUM_EXPR} AS parts_value"
    )
    return totals_df.where("parts_value != total_value")


def find_stage_sequence_breaks(events_df: DataFrame) -> DataFrame:
    """Return events that break their deal's stage sequence, a sign of missing or duplicate data."""
    lagged_timeline = build_deal_timeline(filter_valid_events(events_df)).measure(
        previous_stage=previous("new_stage"), previous_time=previous("event_timestamp")
    )
    is_first = isnull("previous_time")
    is_creation_event = is_creation().eqNullSafe(True)
    previous_stage = col("previous_stage")
    is_reopened = previous_stage.isin(*TERMINAL_STAGES) & (
        col("new_stage") != previous_stage
    )
    violation_type = (
        when(is_first, when(~is_creation_event, "no_creation"))
        .when(is_creation_event, "recreated")
        .when(~previous_stage.eqNullSafe(col("old_stage")), "stage_mismatch")
        .when(is_reopened, "reopened")
    )
    return lagged_timeline.rows.select(
        *TOPIC_POSITION,
        "deal_id",
        "event_timestamp",
        "event_type",
        "previous_stage",
        "old_stage",
        "new_stage",
        violation_type.alias("problem"),
    ).where("problem IS NOT NULL")


def _is_lost(stage_col: str) -> Column:
    return col(stage_col) == LOST


def _unique_key_checks() -> list[Check]:
    return [unique(model, column) for model, column in KEY_COLUMNS.items()]


def _accepted_stage_checks() -> list[Check]:
    return [
        accepted_values(*model_column, stages)
        for model_column, stages in ACCEPTED_STAGES.items()
    ]


def _positive_amount_check() -> Check:
    return accepted_range(DIMENSION, "deal_value", lower=0, inclusive=False)
