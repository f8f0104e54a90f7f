"""Drift detection between two large tables that should be identical."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from dealtrail.operators.sizes import will_be_broadcast
from dealtrail.operators.skew import RowCounts, salted_join
from dealtrail.sources.scratch import materialize


def find_drifted_keys(
    stored_df: DataFrame,
    rebuilt_df: DataFrame,
    key: str,
    likely_keys_df: DataFrame | None = None,
    checksums: bool = True,
) -> DataFrame:
    """Return each `row_key` whose rows differ between tables. Nulls match and duplicates count.

    The result has the counts `stored_rows`, `rebuilt_rows`, `missing_rows` (only in the rebuilt
    table) and `surplus_rows` (only in the stored table). Per-key checksums are compared first, so
    full rows are shuffled only for mismatched keys, at the cost of a second scan.

    Rows for each `row_key` in `likely_keys_df` are compared in the first scan, so the second is
    needed only if another key differs. Tables with one row per key do not benefit from `checksums`
    and are scanned once when it is disabled. Neither option affects the result.
    """
    columns = rebuilt_df.columns
    combined_df = stored_df.select(*columns, lit(1).alias("_sign")).union(
        rebuilt_df.select("*", lit(-1))
    )
    values = struct(*(name for name in columns if name != key))
    if not checksums:
        return _find_mismatched_keys(
            _count_rows_by_side(combined_df, key, columns, values)
        )

    # Keys are looked up by 32-bit hash. A collision only causes an extra key to be compared.
    flagged_df = _flag_likely_drift(
        combined_df.withColumn("_hash", F.hash(key)), likely_keys_df
    )
    observation = Observation()
    first_pass_df = _count_rows_by_side(
        flagged_df, key, columns, when(col("_is_likely"), values)
    ).observe(
        observation,
        expr("count_if(_is_suspect) AS suspects"),
        expr("sum(if(_is_exact, 0, _stored + _rebuilt)) AS total"),
        expr("max(if(_is_exact, 0, _stored + _rebuilt)) AS largest"),
    )
    first_pass_df = materialize(first_pass_df.where("_is_exact OR _is_suspect"))
    exact_counts_df = first_pass_df.where("_is_exact")
    if not observation.get["suspects"]:
        return _find_mismatched_keys(exact_counts_df)

    mismatch_hashes_df = materialize(_hashes(first_pass_df.where("_is_suspect")))
    remaining_df = flagged_df.where("NOT _is_likely")
    counts = RowCounts(observation.get["total"], observation.get["largest"])
    remaining_df = salted_join(
        remaining_df,
        mismatch_hashes_df,
        ["_hash"],
        "left_semi",
        nulls_match=False,
        counts=counts,
    )
    return _find_mismatched_keys(
        exact_counts_df.union(_count_rows_by_side(remaining_df, key, columns, values))
    )


def _hashes(keys_df: DataFrame) -> DataFrame:
    return keys_df.select(F.hash("row_key").alias("_hash"))


def _flag_likely_drift(df: DataFrame, likely_keys_df: DataFrame | None) -> DataFrame:
    """Add `_is_likely`. Key sets too large to broadcast are ignored to avoid shuffling `df`."""
    if likely_keys_df is not None:
        hashes_df = materialize(_hashes(likely_keys_df).distinct()).toDF("_likely")
        if will_be_broadcast(hashes_df):
            joined_df = df.join(hashes_df, expr("_hash = _likely"), "left")
            return joined_df.withColumn("_is_likely", isnotnull("_likely"))
    return df.withColumn("_is_likely", lit(False))


def _count_rows_by_side(
    df: DataFrame, key: str, columns: Sequence[str], values: Column
) -> DataFrame:
    """Count each side's rows by key and `values`, comparing checksums where `values` is null."""
    # Spark's hash skips nulls, so include a null indicator for each column.
    digest = xxhash64(*columns, *map(isnull, columns))
    # Sum the 32-bit halves as bigints. Summing full digests would require much slower decimals.
    return (
        df.withColumns({"_values": values, "_digest": digest})
        .groupBy(col(key).alias("row_key"), "_values")
        .agg(
            expr("count_if(_sign > 0) AS _stored"),
            expr("count_if(_sign < 0) AS _rebuilt"),
            expr("sum(shiftright(_digest, 32) * _sign) AS _high"),
            expr("sum(shiftright(shiftleft(_digest, 32), 32) * _sign) AS _low"),
        )
        .selectExpr(
            "row_key",
            "_stored",
            "_rebuilt",
            "_values IS NOT NULL AS _is_exact",
            "_values IS NULL AND (_high != 0 OR _low != 0) AS _is_suspect",
        )
    )


def _find_mismatched_keys(counts_df: DataFrame) -> DataFrame:
    key_totals_df = counts_df.groupBy("row_key").agg(
        expr("sum(_stored) AS stored_rows"),
        expr("sum(_rebuilt) AS rebuilt_rows"),
        expr("sum(greatest(_rebuilt - _stored, 0)) AS missing_rows"),
        expr("sum(greatest(_stored - _rebuilt, 0)) AS surplus_rows"),
    )
    return key_totals_df.where("missing_rows + surplus_rows > 0")
