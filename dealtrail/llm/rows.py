"""Helpers for joining results back to input rows, regardless of their ids and column names."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, struct, xxhash64


def row_key(*columns: str) -> Column:
    """Build a join key from `doc_id`, `text` and `columns` that tolerates null or duplicate ids."""
    # A materialized digest is read back as nullable. Joining it to a non-nullable one would add a
    # cast and an extra shuffle.
    digest = nullif(xxhash64(xxhash64("text"), *columns), lit(0))
    return struct(col("doc_id").alias("doc_id"), digest.alias("digest"))


def temp_column_name() -> str:
    """Return a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_name = temp_column_name()
    with_struct = df.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `results` on `row` = `key`, and add the columns returned by `build_columns`.

    `build_columns` receives the single matching result row as a struct, or null if there is none.
    `results` should be materialized, so that Spark can decide whether to broadcast it and can split
    partitions skewed by a heavily duplicated row.
    """
    key_name = temp_column_name()
    result_name = temp_column_name()
    packed = results.select(col("row").alias(key_name), struct("*").alias(result_name))
    joined = df.withColumn(key_name, key).join(packed, key_name, "left")
    return joined.withColumns(dict(build_columns(col(result_name)))).drop(
        key_name, result_name
    )
