"""Upserts into a bucketed Spark table, for clusters whose table format has no `MERGE INTO`."""

import hashlib
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import StructType

from dealtrail.functions.numbers import row_count
from dealtrail.operators.changes import DELETED_COLUMN
from dealtrail.sources.frames import (
    ZSTD_PARQUET_OPTIONS,
    to_column_ddl,
    create_empty_df,
)
from dealtrail.sources.loads import FULL_LOAD, LoadFolder
from dealtrail.sources.paths import SharedPath

_CATALOG_SCHEMA = "dealtrail_upserts"


class UpsertTable:
    """A merge-on-read table with one row per key. Each upsert adds a partition of changed rows.

    Write cost is proportional to the size of the change, and an interrupted write leaves the table
    unchanged. All partitions are bucketed by key, so Spark finds the latest row per key without a
    shuffle. The first write fixes the number of `buckets`, which defaults to one per cluster core.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: str,
        key: Sequence[str],
        buckets: int | None = None,
    ):
        self.spark = folder.spark
        self.loads = LoadFolder(folder.absolute())
        self.schema = StructType.fromDDL(schema)
        self.key = tuple(key)
        self._buckets_if_new = buckets or self.spark.sparkContext.defaultParallelism
        self._registered: set[str] = set()

    def read(
        self, narrow: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows. `narrow` is an optional key filter applied before the merge."""
        load_names = [load.folder.name for load in self.loads.live()]
        stored_df = self._partitions(load_names).select("_key.*", "*")
        df = narrow(stored_df)
        if len(load_names) > 1:
            changes_df = stored_df.where(col("_load").isin(load_names[1:])).select(
                *self.key, "_key", "_load"
            )
            changes_df = narrow(changes_df).select("_key", "_load")
            is_superseded = expr("_key = _later_key AND _load < _later_load")
            df = df.join(
                changes_df.toDF("_later_key", "_later_load"), is_superseded, "left_anti"
            )
        return df.where(~col(DELETED_COLUMN)).select(*self.schema.names)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key is in `keys_df`. Only the lookup keys are shuffled."""
        lookup_keys_df = keys_df.select(struct(*self.key).alias("_key"))
        return self.read(lambda df: df.join(lookup_keys_df, "_key", "left_semi"))

    def is_new(self) -> bool:
        """Return whether the table has no committed writes."""
        return not self.loads.committed()

    def replace(self, df: DataFrame) -> int:
        return self._write(df, FULL_LOAD)

    def upsert(self, changes_df: DataFrame) -> int:
        """Insert or update rows by key and return the number of rows written.

        A row whose optional `_deleted` column is true is a tombstone that deletes its key. Keys
        must be unique in `changes_df`. If it is empty, the table is left unchanged.
        """
        return self._write(changes_df, "changes")

    def compact(self) -> None:
        """Compact all partitions into one. This rewrites the table, so upserts never trigger it."""
        if len(self.loads.live()) > 1:
            self.replace(self.read())

    @cached_property
    def _buckets(self) -> int:
        if not self.loads.folder.glob("_buckets.*"):
            (self.loads.folder / f"_buckets.{self._buckets_if_new}").touch()
        return int(self.loads.folder.glob("_buckets.*")[0].name.partition(".")[2])

    def _as_stored(self, df: DataFrame) -> DataFrame:
        """Pack the key into a struct so that a plain equi-join is null-safe and uses bucketing."""
        is_deleted = col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else lit(False)
        value_columns = [name for name in self.schema.names if name not in self.key]
        return df.select(
            struct(*self.key).alias("_key"),
            *value_columns,
            is_deleted.alias(DELETED_COLUMN),
        )

    def _partitions(self, load_names: list[str]) -> DataFrame:
        """Read the partitions for the given loads.

        The files are the source of truth, so the table and its partitions are registered in the
        catalog if they are missing.
        """
        empty_df = self._as_stored(create_empty_df(self.spark, self.schema)).withColumn(
            "_load", lit("")
        )
        if not load_names:
            return empty_df
        table_ddl = (
            f"({to_column_ddl(empty_df.schema)}) USING parquet PARTITIONED BY (_load) CLUSTERED BY "
            f"(_key) INTO {self._buckets} BUCKETS LOCATION {self.loads.folder.quoted}"
        )
        table = f"{_CATALOG_SCHEMA}.table_{hashlib.sha256(table_ddl.encode()).hexdigest()[:32]}"
        if not self._registered:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_CATALOG_SCHEMA}")
            self.spark.sql(f"CREATE EXTERNAL TABLE IF NOT EXISTS {table} {table_ddl}")
        if unregistered_loads := set(load_names) - self._registered:
            partition_specs = " ".join(
                f"PARTITION (_load = '{load_name}') LOCATION {(self.loads.folder / load_name).quoted}"
                for load_name in unregistered_loads
            )
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}")
            self._registered |= unregistered_loads
        return self.spark.table(table).where(col("_load").isin(load_names))

    def _write(self, df: DataFrame, label: str) -> int:
        load = self.loads.begin(label)
        observation = Observation()
        # Bucketed writes require a named table. It is external, so dropping it keeps the files.
        temp_table = f"{_CATALOG_SCHEMA}.load_{uuid.uuid4().hex}"
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_CATALOG_SCHEMA}")
        (
            self._as_stored(df)
            .repartition(self._buckets, "_key")
            .observe(observation, row_count().alias("rows"))
            .write.bucketBy(self._buckets, "_key")
            .saveAsTable(
                temp_table,
                format="parquet",
                path=load.folder.uri,
                **ZSTD_PARQUET_OPTIONS,
            )
        )
        self.spark.sql(f"DROP TABLE {temp_table}")
        rows_written = observation.get["rows"]
        if rows_written or label == FULL_LOAD:
            load.commit()
        return rows_written
