"""Expansion of validity intervals into calendar days, without joining to a calendar table.

A *span* is a row with an inclusive `first_day` and `last_day`. Each span is exploded into only
the days it covers, so the cost is proportional to the output size.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType

from dealtrail.functions.clock import utc_date
from dealtrail.functions.constants import constant_array
from dealtrail.operators.joins import union_by_name
from dealtrail.operators.search import count_at_most

SPAN_COLUMNS = ("first_day", "last_day")
DAYS_PER_WEEK = 7


def with_day_spans(
    versions_df: DataFrame, through: date, since: date | None = None
) -> DataFrame:
    """Add the span of UTC days on which each version was valid at end of day.

    Spans are clipped to the range from `since` to `through`. Versions with no such day are
    dropped, including those that are undated, superseded on their first day, or start later.
    """
    first_day = greatest(utc_date("valid_from"), lit(since))
    last_day = least(date_sub(utc_date("valid_to"), 1), lit(through))
    spans_df = versions_df.withColumns({"first_day": first_day, "last_day": last_day})
    return spans_df.where("valid_from IS NOT NULL AND first_day <= last_day")


def explode_span_days(spans_df: DataFrame, day_col: str) -> DataFrame:
    """Explode each span into one row per day."""
    exploded_df = spans_df.withColumn(
        day_col, explode(_epoch_day_sequence("first_day", "last_day"))
    )
    return exploded_df.withColumn(day_col, date_from_unix_date(day_col)).drop(
        *SPAN_COLUMNS
    )


def explode_selected_days(
    spans_df: DataFrame, days: Sequence[date], day_col: str
) -> DataFrame:
    """Explode each span into the `days` it covers. `days` must be ascending and unique."""
    indexed_df = count_days_before(spans_df, "_start", days, col("first_day"))
    indexed_df = count_days_before(indexed_df, "_stop", days, date_add("last_day", 1))
    return explode_day_range(indexed_df, days, "_start", "_stop", day_col).drop(
        *SPAN_COLUMNS
    )


def count_days_before(
    df: DataFrame, output_col: str, days: Sequence[date], day: Column
) -> DataFrame:
    """Add the number of ascending `days` before `day`, which is its left insertion index."""
    return count_at_most(
        df, output_col, date_sub(day, 1), _dates_to_json(days), DateType()
    )


def explode_day_range(
    df: DataFrame, days: Sequence[date], start_col: str, stop_col: str, day_col: str
) -> DataFrame:
    """Explode each row over `days[start:stop]`, with indexes from `start_col` and `stop_col`."""
    all_days = constant_array(_dates_to_json(days), DateType())
    selected_days = F.slice(
        all_days, col(start_col) + 1, col(stop_col) - col(start_col)
    )
    return df.withColumn(day_col, explode(selected_days)).drop(start_col, stop_col)


def compute_weekly_changes(
    spans_df: DataFrame, key: str, state_cols: Sequence[str], end_date: date
) -> DataFrame:
    """Return each entity's changes between weekly snapshots, the last taken on `end_date`.

    There is one row per entity and snapshot `day` on which the active span differs from a week
    earlier. `before` and `after` are structs of `state_cols`, and `before` is null for the first
    snapshot. `weeks_unchanged` counts the subsequent snapshots for which `after` remains valid.
    Each entity's spans must be contiguous.
    """

    def full_weeks_before_end(day: Column) -> Column:
        return floor(datediff(lit(end_date), day) / DAYS_PER_WEEK).cast("int")

    max_weeks_back = full_weeks_before_end(col("first_day"))
    min_weeks_back = greatest(
        full_weeks_before_end(date_add("last_day", 1)) + 1, lit(0)
    )
    snapshots_df = spans_df.where(max_weeks_back >= min_weeks_back).select(
        key,
        date_sub(lit(end_date), max_weeks_back * DAYS_PER_WEEK).alias("day"),
        (max_weeks_back - min_weeks_back).alias("weeks_unchanged"),
        struct(*state_cols).alias("after"),
    )
    # At most one row per entity and week remains, so this window has no hot keys.
    return snapshots_df.withColumn(
        "before", lag("after").over(Window.partitionBy(key).orderBy("day"))
    )


def find_changed_days(
    old_df: DataFrame, new_df: DataFrame, key: str, state_cols: Sequence[str]
) -> DataFrame:
    """Return each `day` on which two sets of spans differ, with the count of affected `entities`.

    The inputs are compared only at span boundaries: each span's first day and the day after it ends.
    """

    def tag_side(spans_df: DataFrame, is_new: bool) -> DataFrame:
        return spans_df.select(
            key, *state_cols, *SPAN_COLUMNS, lit(is_new).alias("_is_new")
        )

    def boundary_state(is_new: bool) -> Column:
        return F.max(when(col("_is_new") == is_new, struct("present", *state_cols)))

    def forward_fill_state(side: str) -> Column:
        latest = last(side, ignorenulls=True).over(entity_window)
        return when(latest["present"], latest)

    entity_window = Window.partitionBy(key).orderBy("day")
    deltas_df = (
        union_by_name([tag_side(old_df, False), tag_side(new_df, True)])
        .repartition(key)
        .selectExpr(
            "*", "stack(2, first_day, true, last_day + 1, false) AS (day, present)"
        )
        .groupBy(key, "day")
        .agg(boundary_state(False).alias("old"), boundary_state(True).alias("new"))
        .withColumn(
            "differs",
            (~forward_fill_state("old").eqNullSafe(forward_fill_state("new"))).cast(
                "int"
            ),
        )
        .withColumn("step", col("differs") - lag("differs", 1, 0).over(entity_window))
        .groupBy("day")
        .agg(F.sum("step").alias("step"))
    )
    entity_count = F.sum("step").over(Window.orderBy("day")).alias("entities")
    daily_df = fill_missing_days(deltas_df, "day", through=None, flows=["step"])
    return daily_df.select("day", entity_count).where("entities > 0")


def fill_missing_days(
    daily_df: DataFrame,
    day_col: str,
    through: date | None,
    flows: Sequence[str],
    by: Sequence[str] = (),
    step: int = 1,
) -> DataFrame:
    """Fill the gaps in each group's daily time series, from its first day up to `through`.

    If `through` is None, each series ends on its last existing day. The `flows` columns are 0 on
    added days. Each group must have at most one row per day, which bounds the window size.
    """
    next_day = lead(day_col).over(Window.partitionBy(*by).orderBy(day_col))
    is_original_row = col("_filled") == unix_date(day_col)
    return (
        daily_df.withColumn(
            "_until", coalesce(date_sub(next_day, step), lit(through), day_col)
        )
        .withColumn("_filled", explode(_epoch_day_sequence(day_col, "_until", step)))
        .select(
            *by,
            date_from_unix_date("_filled").alias(day_col),
            *(
                when(is_original_row, col(flow)).otherwise(0).alias(flow)
                for flow in flows
            ),
        )
    )


def _epoch_day_sequence(start_col: str, end_col: str, step: int = 1) -> Column:
    """Return a sequence of epoch days, avoiding the per-element time zone conversion of dates."""
    return sequence(unix_date(start_col), unix_date(end_col), lit(step))


def _dates_to_json(days: Sequence[date]) -> list[str]:
    return [f'"{day.isoformat()}"' for day in days]
