"""Ordered window functions that stay parallel under key skew.

A standard window sorts all rows of a key in one task. A `Timeline` splits each hot key into slices
of consecutive rows and runs the window per slice. Without hot keys it is a standard window.

    timeline = Timeline.of(events, ["user_id"], ["ts", "event_id"])
    timeline.measure(previous_ts=previous("ts")).rows

Values cross slice boundaries in one of two ways. For lag and lead, it is enough for adjacent slices
to overlap at the boundary row. Anything else, such as the number of rows before a slice, is
aggregated into one summary row per slice and joined back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from dealtrail.functions import ColumnOrName, as_column
from dealtrail.functions.numbers import row_count
from dealtrail.operators.joins import null_safe_join
from dealtrail.operators.skew import SliceBoundaries, find_split_points

_SLICE = "_slice"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into three steps so that it can be computed across slices.

    `summary` aggregates a slice, given its sort key as a struct. `across` is a window function over
    a key's slice summaries that returns the carry: the contribution of the other slices. `within`
    computes a row's result from its own slice and the carry, which is null for an unsplit key.
    """

    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    within: Callable[[WindowSpec, Column], Column]
    # Row offset for a measure that reads only an adjacent row: -1 for lag, 1 for lead.
    neighbour: int = 0
    descending: bool = False


def previous(value: ColumnOrName) -> WindowMeasure:
    """Return the previous row's value (lag), or null for a key's first row."""
    return WindowMeasure(
        summary=lambda sort_key: max_by(value, sort_key),
        across=lambda last_value, slice_window: lag(last_value).over(slice_window),
        within=lambda window, carry: call_function("lag", value, lit(1), carry).over(
            window
        ),
        neighbour=-1,
    )


def following(value: ColumnOrName) -> WindowMeasure:
    """Return the next row's value (lead), or null for a key's last row."""
    return WindowMeasure(
        summary=lambda sort_key: min_by(value, sort_key),
        across=lambda first_value, slice_window: lead(first_value).over(slice_window),
        within=lambda window, carry: call_function("lead", value, lit(1), carry).over(
            window
        ),
        neighbour=1,
    )


def position() -> WindowMeasure:
    """Return the 1-based row number within the key, as a bigint."""
    return WindowMeasure(
        summary=lambda _: row_count(),
        across=lambda size, slice_window: F.sum(size).over(
            slice_window.rowsBetween(*_PRECEDING_ROWS)
        ),
        within=lambda window, carry: row_number().over(window).cast("bigint")
        + zeroifnull(carry),
    )


def sum_before(value: ColumnOrName) -> WindowMeasure:
    """Return the sum over the key's preceding rows, or 0 if there are none."""
    return _aggregate_measure(
        value, F.sum, _PRECEDING_ROWS, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def min_before(value: ColumnOrName) -> WindowMeasure:
    """Return the minimum non-null value in the key's preceding rows."""
    return _aggregate_measure(value, F.min, _PRECEDING_ROWS, least)


def max_before(value: ColumnOrName) -> WindowMeasure:
    """Return the maximum non-null value in the key's preceding rows."""
    return _aggregate_measure(value, F.max, _PRECEDING_ROWS, greatest)


def total(value: ColumnOrName) -> WindowMeasure:
    """Return the sum over all rows of the key."""
    return _aggregate_measure(
        value, F.sum, _ALL_ROWS, lambda local, overall: coalesce(overall, local)
    )


def final(*columns: str) -> WindowMeasure:
    """Return a struct of the given columns from the key's last row."""
    row = struct(*columns)
    measure = _aggregate_measure(
        row, last, _ALL_ROWS, lambda local, overall: coalesce(overall, local)
    )
    return replace(measure, summary=lambda sort_key: max_by(row, sort_key))


def last_known(value: ColumnOrName) -> WindowMeasure:
    """Return the nearest non-null value in a preceding row (a backward as-of lookup)."""
    return _nearest_non_null(as_column(value), max_by)


def next_known(value: ColumnOrName) -> WindowMeasure:
    """Return the nearest non-null value in a following row (a forward as-of lookup).

    Sorts in descending order because Spark takes quadratic time for an unbounded following frame.
    """
    return replace(_nearest_non_null(as_column(value), min_by), descending=True)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `key` and sorted by ascending `order`, nulls first.

    Null is treated as a regular key value. All operations on a timeline share a single shuffle of
    its rows.
    """

    frame: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    cuts: SliceBoundaries | None
    # True until the first operation, while the data is unshuffled and has all its boundary rows.
    untouched: bool = True

    @classmethod
    def of(
        cls, df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Timeline:
        """Create a timeline from rows whose `order_cols` are unique within each key.

        Empty `key_cols` give a single global ordering. Large inputs are scanned more than once, so
        pass a stored table or a cheap view of one.
        """
        return cls.cut_at(
            find_split_points(df, key_cols, order_cols), df, key_cols, order_cols
        )

    @classmethod
    def cut_at(
        cls,
        boundaries: SliceBoundaries | None,
        df: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str],
    ) -> Timeline:
        """Like `of`, but with slice boundaries already computed from `df`."""
        sliced_df = df if boundaries is None else boundaries.number_slices(df, _SLICE)
        return cls(sliced_df, tuple(key_cols), tuple(order_cols), boundaries)

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE)

    def where(self, condition: ColumnOrName) -> Timeline:
        """Filter the rows. Subsequent measures see only the matching rows."""
        return replace(
            self, frame=self._shuffled(self.frame.where(condition)), untouched=False
        )

    def measure(self, **measures: WindowMeasure) -> Timeline:
        """Add one column per named measure."""
        offsets = {measure.neighbour for measure in measures.values()}
        if self.cuts is None:
            result_df = self._windowed(self.frame, measures)
        elif self.untouched and offsets in ({-1}, {1}):
            result_df = self._by_overlap(measures, offsets.pop())
        else:
            result_df = self._by_summaries(measures)
        return replace(self, frame=result_df, untouched=False)

    def _by_overlap(self, measures: dict[str, WindowMeasure], offset: int) -> DataFrame:
        """Compute lag or lead by duplicating each boundary row into both adjacent slices.

        Only the copy in the same slice as the row at `offset` is kept.
        """
        sides = when(self.cuts.starts_slice(_SLICE), lit([-1, 1])).otherwise(lit([0]))
        overlapping_df = self.frame.withColumn("_side", explode(sides)).withColumn(
            _SLICE, expr(f"{_SLICE} + least(_side, 0)")
        )
        return (
            self._windowed(overlapping_df, measures)
            .where(f"_side != {-offset}")
            .drop("_side")
        )

    def _by_summaries(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        group_cols = [*self.key, _SLICE]
        sort_key = struct(*self.order)
        summaries_df = (
            self.frame.where(self.cuts.is_hot)
            .groupBy(*group_cols)
            .agg(
                *(
                    measure.summary(sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        carry_cols = [
            measure.across(
                col(name), _window(self.key, [_SLICE], measure.descending)
            ).alias(name)
            for name, measure in measures.items()
        ]
        # Safe to broadcast: one row per slice of a hot key, bounded by `skew.MAX_SLICES`.
        carry_df = broadcast(
            summaries_df.select(*group_cols, struct(*carry_cols).alias("_others"))
        )
        joined_df = null_safe_join(self.frame, carry_df, group_cols, "left")
        return self._windowed(joined_df, measures, col("_others")).drop("_others")

    def _windowed(
        self,
        df: DataFrame,
        measures: dict[str, WindowMeasure],
        carry_struct: Column | None = None,
    ) -> DataFrame:
        partition_cols = self.key if self.cuts is None else (*self.key, _SLICE)
        directions = {measure.descending for measure in measures.values()}
        windows = {
            descending: _window(partition_cols, self.order, descending)
            for descending in directions
        }
        carries = (
            dict.fromkeys(measures, lit(None)) if carry_struct is None else carry_struct
        )
        return self._shuffled(df).withColumns(
            {
                name: measure.within(windows[measure.descending], carries[name])
                for name, measure in measures.items()
            }
        )

    def _shuffled(self, df: DataFrame) -> DataFrame:
        """Repartition by key and slice on the first operation, if any key was split.

        This must be explicit: Spark would skip the window's shuffle for data that is already
        partitioned by key, leaving all slices of a hot key in one task.
        """
        return df.repartition(*self.key, _SLICE) if self.cuts and self.untouched else df


# Any callable with the same signature as `Timeline.of`.
TimelineFactory = Callable[[DataFrame, Sequence[str], Sequence[str]], Timeline]


def _window(
    partition_cols: Sequence[str], order_cols: Sequence[str], descending: bool
) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(
        *(map(desc, order_cols) if descending else order_cols)
    )


def _aggregate_measure(
    value: ColumnOrName, agg_fn: Callable, frame: tuple[int, int], merge_fn: Callable
) -> WindowMeasure:
    """Build a measure from an aggregate that gives the same result over summaries as over rows."""
    return WindowMeasure(
        summary=lambda _: agg_fn(value),
        across=lambda partial, slice_window: agg_fn(partial).over(
            slice_window.rowsBetween(*frame)
        ),
        within=lambda window, carry: merge_fn(
            agg_fn(value).over(window.rowsBetween(*frame)), carry
        ),
    )


def _nearest_non_null(value: Column, summary_fn: Callable) -> WindowMeasure:
    measure = _aggregate_measure(
        value, lambda column: last(column, True), _PRECEDING_ROWS, coalesce
    )
    return replace(
        measure,
        summary=lambda sort_key: summary_fn(value, when(value.isNotNull(), sort_key)),
    )
