"""Build SCD Type 2 history for any entity from a log of full-state events."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, isnull, lit

from dealtrail.operators.timeline import (
    TimelineFactory,
    Timeline,
    following,
    position,
    previous,
)

# Decides whether an event starts a new version, given each tracked column's previous value.
ChangeRule = Callable[[Mapping[str, Column]], Column]


def any_value_differs(before: Mapping[str, Column]) -> Column:
    """Detect a change in any tracked column, including to or from null. The default rule."""
    return ~reduce(
        operator.and_, (equal_null(old, name) for name, old in before.items())
    )


def non_null_value_changed(before: Mapping[str, Column]) -> Column:
    """Detect a change in any tracked column, ignoring changes to or from null."""
    return reduce(operator.or_, (old != col(name) for name, old in before.items()))


def build_versions(
    events: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    tracked: Sequence[str],
    change_rule: ChangeRule = any_value_differs,
    timeline_factory: TimelineFactory = Timeline.of,
) -> DataFrame:
    """Return each entity's first event and every event that starts a new version.

    The first column of `order` is the event time. Adds a 1-based `version_number` and the half-open
    interval [`valid_from`, `valid_to`), where `valid_to` is the start of the next version.
    `is_current` is true where `valid_to` is null. Zero-length versions are included.
    """
    lag_measures = {f"_previous_{name}": previous(name) for name in tracked}
    has_changed = change_rule({name: col(f"_previous_{name}") for name in tracked})
    versions = (
        timeline_factory(events, key, order)
        .measure(_follows=previous(lit(True)), **lag_measures)
        .where(isnull("_follows") | has_changed)
        .measure(version_number=position(), valid_to=following(order[0]))
    )
    return versions.rows.drop("_follows", *lag_measures).withColumns(
        {"valid_from": col(order[0]), "is_current": isnull("valid_to")}
    )
