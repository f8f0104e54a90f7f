"""Refresh the warehouse as standard catalog tables that SQL-only users can query by name."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count_if, inline, isnull, lit, struct

from dealtrail.functions.numbers import row_count
from dealtrail.jobs.gold import build_gold
from dealtrail.jobs.silver import rebuild_silver
from dealtrail.plans.silver import to_staging
from dealtrail.sources.lease import exclusive_run
from dealtrail.sources.loads import Load
from dealtrail.sources.scratch import ScratchDir
from dealtrail.sources.warehouse import Draft, Warehouse
from dealtrail.tables import BRONZE, SILVER

# Plain file formats. Any other format is assumed to support transactional table replacement.
_FILE_FORMATS = ("parquet", "orc")


class CatalogTables(Warehouse):
    """A warehouse that uses a caller-supplied SQL schema per layer and omits helper columns."""

    def __init__(
        self,
        spark: SparkSession,
        root: object,
        schemas: Mapping[str, str],
        table_format: str,
    ):
        super().__init__(spark, root, file_format=table_format.lower())
        for schema in schemas.values():
            if not all(part.isidentifier() for part in schema.split(".")):
                raise ValueError(
                    f"A schema name must consist of plain identifiers: {schema!r}"
                )
        self.schemas = dict(schemas)

    def sql_name(self, table: str) -> str:
        layer, separator, name = table.partition(".")
        return self.schemas[layer] + separator + name

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.sql_name(table))

    def read(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(self.sql_name(table))
        return self.spark.table(self.sql_name(table))

    def draft(self, table: str, df: DataFrame) -> Draft:
        df = df.drop("stage_order")
        if self.file_format in _FILE_FORMATS:
            return super().draft(table, df)
        scratch_dir = ScratchDir(self.spark)
        return Draft(table, Load(scratch_dir.folder), scratch_dir.materialize(df))

    def publish(self, pending_write: Draft) -> DataFrame:
        if self.file_format in _FILE_FORMATS:
            return super().publish(pending_write)
        self._create_schema(pending_write.table)
        pending_write.rows.writeTo(self.sql_name(pending_write.table)).using(
            self.file_format
        ).createOrReplace()
        return self.read(pending_write.table)

    def append_stream(self, table: str, stream_df: DataFrame) -> None:
        """Append new rows since the last checkpoint. Spark's sink writes each row exactly once."""
        self._create_schema(table)
        checkpoint_path = self.root / "_checkpoints" / f"catalog.{table}"
        # An explicit path makes the table external, so it can also be registered in a new catalog.
        writer = stream_df.writeStream.options(
            checkpointLocation=checkpoint_path, path=self.folder(table)
        )
        writer = writer.format(self.file_format).trigger(availableNow=True)
        writer.toTable(self.sql_name(table)).awaitTermination()


def publish_to_catalog(
    bronze_stream: DataFrame, tables: CatalogTables, as_of: date
) -> None:
    """Append new bronze rows, then rebuild silver and gold.

    Raises `SilverGateError` if silver fails the quality gate. All runs share one checkpoint, so
    each must stream from the same sources.
    """
    with exclusive_run(tables.root):
        tables.append_stream(BRONZE, bronze_stream)
        rebuild_silver(tables.read(BRONZE), tables)
        build_gold(to_staging(tables.read(SILVER)), tables, as_of)


def describe_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Profile a catalog table: each column's type and null count, plus format and row count."""
    df = spark.table(table_name)
    metadata_df = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}")
    table_format = metadata_df.where("col_name = 'Provider'").first().data_type.lower()
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            lit(data_type).alias("data_type"),
            lit(table_format).alias("table_format"),
            row_count().alias("row_count"),
            count_if(isnull(column)).alias("null_count"),
        )
        for column, data_type in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
