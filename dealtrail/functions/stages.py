"""Column expressions for deal stages and event types."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from dealtrail.functions import ColumnOrName
from dealtrail.functions.constants import map_lookup
from dealtrail.vocabulary import (
    BOUNDARY_EVENT_TYPES,
    DEAL_CREATED,
    FUNNEL_STAGES,
    TRANSITION_EVENT_TYPES,
    WIN_PROBABILITIES,
)


def stage_rank(stage: ColumnOrName, stages: Sequence[str] = FUNNEL_STAGES) -> Column:
    """Return the stage's 1-based position in `stages`, or null if it is not listed."""
    return map_lookup(stage, {name: rank for rank, name in enumerate(stages, start=1)})


def win_probability(
    stage: ColumnOrName, probabilities: Mapping[str, Decimal] = WIN_PROBABILITIES
) -> Column:
    """Return the stage's forecast weight, or 0, as a decimal to keep weighted amounts exact."""
    return coalesce(map_lookup(stage, probabilities), lit(0))


def is_creation() -> Column:
    return col("event_type") == DEAL_CREATED


def is_move() -> Column:
    """Return whether the event is a stage transition."""
    return col("event_type").isin(*TRANSITION_EVENT_TYPES)


def is_stage_boundary() -> Column:
    """Return whether the event resets the deal's time in stage."""
    return col("event_type").isin(*BOUNDARY_EVENT_TYPES)


def is_transition_to(*stages: str) -> Column:
    return is_move() & col("new_stage").isin(*stages)
