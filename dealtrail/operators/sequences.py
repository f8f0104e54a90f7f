"""Gap and duplicate detection for integer sequences that should be consecutive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
)

from dealtrail.functions.numbers import row_count
from dealtrail.operators.skew import salted_join
from dealtrail.operators.timeline import Timeline, position, previous
from dealtrail.sources.scratch import materialize

_BLOCK_BITS = 6
_BLOCK_SIZE = 1 << _BLOCK_BITS


def find_sequence_defects(df: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Return the maximal contiguous ranges of `missing` and `repeated` numbers for each key.

    Each row has the range's `first` and `last` number, its `problem` type, and the count of missing
    or extra rows (`affected`). Each block of 64 numbers is aggregated into a bitmap before the
    shuffle, and only blocks with more rows than set bits are rechecked for duplicates.
    """
    numbers_df = df.select(
        key,
        col(sequence_col).alias("number"),
        shiftright(sequence_col, _BLOCK_BITS).alias("block"),
    )
    mask = _bit_mask(pmod("number", lit(_BLOCK_SIZE)).cast("int"))
    blocks_df = materialize(
        numbers_df.groupBy(key, "block").agg(
            bit_or(mask).alias("bitmap"), row_count().alias("rows")
        )
    )
    duplicate_blocks_df = blocks_df.where(col("rows") > bit_count("bitmap")).select(
        key, "block"
    )
    candidates_df = salted_join(
        numbers_df, duplicate_blocks_df, [key, "block"], "left_semi"
    )
    return _find_gaps(blocks_df, key).unionByName(
        _find_duplicate_ranges(candidates_df, key)
    )


def _bit_mask(bit_index: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)


def _find_gaps(blocks_df: DataFrame, key: str) -> DataFrame:
    """Return the gaps between the end of each run of set bits and the start of the next."""
    bitmap = col("bitmap")
    bit_index = col("place")
    run_starts = bitmap.bitwiseAND(bitwise_not(shiftleft(bitmap, 1)))
    run_ends = bitmap.bitwiseAND(bitwise_not(shiftrightunsigned(bitmap, 1)))
    boundaries_df = (
        blocks_df.withColumn("place", explode(sequence(lit(0), lit(_BLOCK_SIZE - 1))))
        .where(getbit(run_starts.bitwiseOR(run_ends), bit_index) == 1)
        .select(
            key,
            (col("block") * _BLOCK_SIZE + bit_index).alias("number"),
            (getbit(run_starts, bit_index) == 1).alias("starts_run"),
        )
    )
    lagged = Timeline.of(boundaries_df, [key], ["number"]).measure(
        before=previous("number")
    )
    return lagged.rows.where("starts_run AND number - 1 > before").selectExpr(
        key,
        "before + 1 AS first",
        "number - 1 AS last",
        "'missing' AS problem",
        "number - 1 - before AS affected",
    )


def _find_duplicate_ranges(numbers_df: DataFrame, key: str) -> DataFrame:
    """Group duplicates into ranges using gaps and islands: `number - rank` is constant per range."""
    counts_df = numbers_df.groupBy(key, "number").agg(
        (row_count() - 1).alias("surplus")
    )
    duplicates_df = materialize(counts_df.where("surplus > 0"))
    ranked = Timeline.of(duplicates_df, [key], ["number"]).measure(rank=position())
    return (
        ranked.rows.groupBy(key, expr("number - rank").alias("stretch"))
        .agg(
            F.min("number").alias("first"),
            F.max("number").alias("last"),
            lit("repeated").alias("problem"),
            F.sum("surplus").alias("affected"),
        )
        .drop("stretch")
    )
