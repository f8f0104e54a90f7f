"""Helpers that create DataFrames with an explicit schema from literals or files."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from dealtrail.sources.paths import SharedPath

_SELF_DESCRIBING_FORMATS = ("parquet", "orc")

# Writer options for tables dominated by random IDs, which the default codec compresses poorly.
ZSTD_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan.

    Unlike a DataFrame created from a list of tuples, it needs no Python worker.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_column_ddl(schema: StructType) -> str:
    """Return column DDL with only names and types, for use in a SQL table definition."""
    fields = [StructField(field.name, field.dataType) for field in schema.toNullable()]
    return StructType(fields).toDDL()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return create_literal_df(spark, [], schema)


def read_folders(
    spark: SparkSession, folders: Sequence[SharedPath], schema: StructType | str
) -> DataFrame:
    """Read the Parquet files in `folders`, or return an empty DataFrame if the list is empty."""
    if not folders:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*(folder.uri for folder in folders))


def read_validated(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a table with an explicit schema, checking any Parquet or ORC data for missing columns.

    Without this check, Spark would silently read an unrelated table as rows of nulls.
    """
    df = spark.read.load(path, file_format, schema, **options)
    if file_format not in _SELF_DESCRIBING_FORMATS:
        return df
    try:
        inferred_df = spark.read.load(path, file_format, **options)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return df
        raise
    missing_columns = sorted(set(df.columns) - set(inferred_df.columns))
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    return df


def stream_files(
    path: SharedPath, schema: str, file_format: str = "parquet", **options: str
) -> DataFrame:
    """Create a streaming DataFrame from a single file or from the files added to a directory.

    The source is validated first, so a wrong path fails before its files reach a checkpoint.
    """
    path = path.absolute()
    read_validated(path.spark, path.uri, schema, file_format, **options)
    # Spark can only stream a single file if its path is a glob pattern.
    source = path.parent / f"{{{path.name}}}" if path.is_file() else path
    return path.spark.readStream.load(source.uri, file_format, schema, **options)
