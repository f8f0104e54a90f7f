"""Binary search over a sorted list of constants, without a join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when
from pyspark.sql.types import DataType

from dealtrail.functions.constants import constant_array


def count_at_most(
    df: DataFrame,
    output_col: str,
    probe: Column,
    sorted_values: Sequence[str],
    element_type: DataType,
) -> DataFrame:
    """Add the number of `sorted_values` that are at most `probe`, or 0 if `probe` is null.

    The values must be JSON-encoded and ascending. The binary search uses one projection per tree
    level. Each level holds only its own pivots, so the plan embeds the list once and stays within
    whole-stage codegen.
    """
    result_df = df.withColumns({"_probe": probe.cast(element_type), output_col: lit(0)})
    for level in reversed(range(len(sorted_values).bit_length())):
        stride = 1 << level
        pivot = get(
            constant_array(sorted_values[stride - 1 :: 2 * stride], element_type),
            output_col,
        )
        branch_bit = when(pivot <= col("_probe"), 1).otherwise(0)
        result_df = result_df.withColumn(output_col, col(output_col) * 2 + branch_bit)
    return result_df.drop("_probe")
