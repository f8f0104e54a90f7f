"""Declarative data quality checks: list one check's violations or count failures in bulk."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from dealtrail.functions.numbers import row_count
from dealtrail.operators.joins import union_by_name
from dealtrail.operators.skew import salted_join
from dealtrail.sources.frames import create_literal_df


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column of a model.

    Each row matching the `suspect` predicate counts as `weight` failures (one by default). If
    `allowed_copies` is set, the check applies to distinct values instead: each value that occurs
    in more than `allowed_copies` matching rows counts as one failure. `source` overrides the table
    to check, which defaults to the model itself.
    """

    model: str
    column: str
    rule: str
    suspect: Column
    weight: str | None = None
    allowed_copies: int | None = None
    source: str | None = None

    @property
    def table(self) -> str:
        return self.source or self.model

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the failing rows, or each `bad_value` and its `row_count` for value-level checks."""
        flagged_df = df.where(self.suspect)
        if self.allowed_copies is None:
            return flagged_df
        grouped = flagged_df.groupBy(col(self.column).alias("bad_value"))
        value_counts_df = grouped.agg(row_count().alias("row_count"))
        return value_counts_df.where(col("row_count") > self.allowed_copies)


def not_null(model: str, column: str) -> Check:
    return Check(model, column, "not_null", isnull(column))


def unique(model: str, column: str) -> Check:
    """Check that the column has no duplicate values. Nulls pass."""
    return Check(model, column, "unique", isnotnull(column), allowed_copies=1)


def accepted_values(model: str, column: str, values: Sequence[object]) -> Check:
    """Check that every value is in `values`. Nulls pass."""
    return Check(
        model, column, "accepted_values", ~col(column).isin(*values), allowed_copies=0
    )


def accepted_range(
    model: str,
    column: str,
    lower: object = None,
    upper: object = None,
    inclusive: bool = True,
) -> Check:
    """Check that every value is within the optional lower and upper bounds. Nulls pass."""
    value = col(column)
    if inclusive:
        out_of_range = (value < lit(lower)) | (value > lit(upper))
    else:
        out_of_range = (value <= lit(lower)) | (value >= lit(upper))
    return Check(model, column, "accepted_range", out_of_range)


def find_orphan_rows(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose non-null `foreign_key` has no matching `parent_key` in the parent."""
    parent_keys_df = parent_df.select(col(parent_key).alias(foreign_key)).distinct()
    non_null_df = child_df.where(isnotnull(foreign_key))
    return salted_join(
        non_null_df, parent_keys_df, [foreign_key], "left_anti", nulls_match=False
    ).select(child_df.columns)


def count_failures(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its `failures` count and `passed` flag.

    Each table is scanned once for all of its checks, and all tables share one aggregation.
    """
    structs_by_table: dict[str, list[Column]] = {}
    for check_id, check in enumerate(checks):
        structs_by_table.setdefault(check.table, []).append(
            _build_check_struct(check_id, check)
        )
    flagged_df = union_by_name(
        tables[table].select(inline(array(*structs))).where("weight > 0")
        for table, structs in structs_by_table.items()
    )
    failure_count = coalesce(
        (F.sum("weight") > col("allowed")).cast("bigint"), F.sum("weight")
    )
    failures_df = flagged_df.groupBy("number", "allowed", "value").agg(
        failure_count.alias("failures")
    )
    totals_df = failures_df.groupBy("number").agg(F.sum("failures").alias("failures"))

    checks_df = create_literal_df(
        flagged_df.sparkSession,
        [
            (check_id, check.model, check.column, check.rule)
            for check_id, check in enumerate(checks)
        ],
        "number int, model_name string, column_name string, rule_name string",
    )
    # `totals_df` has at most one row per check, so it is safe to broadcast.
    report_df = checks_df.join(broadcast(totals_df), "number", "left").fillna(
        0, "failures"
    )
    return report_df.withColumn("passed", col("failures") == 0).drop("number")


def _build_check_struct(check_id: int, check: Check) -> Column:
    value = lit(None) if check.allowed_copies is None else col(check.column)
    weight = col(check.weight) if check.weight else lit(1)
    return struct(
        lit(check_id).alias("number"),
        lit(check.allowed_copies).cast("int").alias("allowed"),
        value.cast("string").alias("value"),
        when(check.suspect, weight.cast("bigint")).alias("weight"),
    )
