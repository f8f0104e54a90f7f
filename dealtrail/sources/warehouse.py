"""Storage for bronze, silver and gold tables, registered by name in the Spark catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealtrail.sources.frames import to_column_ddl
from dealtrail.sources.loads import FULL_LOAD, Load, LoadFolder, is_full_load
from dealtrail.sources.paths import SharedPath
from dealtrail.sources.scratch import create_scratch_dir

# Partition column used to register the loads of an append-only table in the catalog.
LOAD_NUMBER = "load_number"


class MissingTableError(LookupError):
    """Raised when reading a table that has no committed loads."""


@dataclass(frozen=True)
class Draft:
    """A staged table overwrite that can be validated before it is published."""

    table: str
    load: Load
    rows: DataFrame


class Warehouse:
    """Tables under one root directory, addressed as `<layer>.<table>`.

    In SQL, `gold.dim_deals` in the warehouse named `crm` is `crm_gold.dim_deals`. The files are
    the source of truth: a table missing from the session's catalog is registered on first read.
    Tables support full overwrites and appends, both of which are atomic.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: object,
        name: str = "crm",
        file_format: str = "parquet",
    ):
        if not name.isidentifier():
            raise ValueError(f"A warehouse name must be a plain identifier: {name!r}")
        self.spark = spark
        self.root = SharedPath(spark, root).absolute()
        self.name = name
        self.file_format = file_format
        self._registered_up_to: dict[str, int] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage, deleted on application exit."""
        scratch_dir = create_scratch_dir(spark)
        return cls(spark, scratch_dir, name=scratch_dir.name)

    def sql_name(self, table: str) -> str:
        return f"{self.name}_{table}"

    def folder(self, table: str) -> SharedPath:
        return self.root / table.replace(".", "/")

    def has(self, table: str) -> bool:
        return self.last_load(table) > 0

    def read(self, table: str) -> DataFrame:
        loads = self._loads(table).live()
        if not loads:
            raise MissingTableError(f"Nothing is stored in {self.folder(table)}")
        if self._registered_up_to.get(table) != loads[-1].number:
            if loads[-1].label == FULL_LOAD:
                self._point_at(table, loads[-1], self._scan(loads[-1]).schema)
            else:
                self._list_loads(table, loads, self._scan(loads[-1]).schema)
        return self._by_name(table)

    def last_load(self, table: str) -> int:
        """Return the table's latest committed load number, or 0 if there is none."""
        return self._loads(table).last_number()

    def read_loads(self, table: str, after: int, through: int) -> DataFrame:
        """Read the rows appended by loads in `(after, through]`, pruning all other partitions."""
        self.read(table)
        df = self.spark.table(self.sql_name(table))
        return df.where(f"{LOAD_NUMBER} BETWEEN {after + 1} AND {through}").drop(
            LOAD_NUMBER
        )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the published table."""
        return self.publish(self.draft(table, df))

    def draft(self, table: str, df: DataFrame) -> Draft:
        load = self._write(table, df, FULL_LOAD)
        return Draft(table, load, self._scan(load, df.schema))

    def publish(self, pending_write: Draft) -> DataFrame:
        pending_write.load.commit()
        self._point_at(
            pending_write.table, pending_write.load, pending_write.rows.schema
        )
        return self._by_name(pending_write.table)

    def append(self, table: str, df: DataFrame, label: str) -> None:
        """Append `df` to the table unless a load with this label is already committed.

        Supports additive schema evolution: new columns read as null in existing rows. Each load
        includes all columns known at write time, so the latest load defines the table schema.
        """
        if is_full_load(label):
            raise ValueError(
                f"The label {FULL_LOAD!r} is kept for loads that replace a table"
            )
        loads = self._loads(table)
        if loads.committed(label):
            return
        if self.has(table):
            existing_df = self.read(table)
            df = existing_df.limit(0).unionByName(df, allowMissingColumns=True)
            type_changes = set(existing_df.dtypes) - set(df.dtypes)
            if type_changes:
                raise TypeError(
                    f"Columns of {table} cannot change their type: {sorted(type_changes)}"
                )
        self._write(table, df, label).commit()
        self._list_loads(table, loads.live(), df.schema)

    def publish_view(self, view: str, select_exprs: list[str], table: str) -> DataFrame:
        """Create or replace a view over a table. It stores no data and reflects later overwrites."""
        self.read(table)
        self._create_schema(view)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name(view)} AS "
            f"SELECT {', '.join(select_exprs)} FROM {self.sql_name(table)}"
        )
        return self._by_name(view)

    def _loads(self, table: str) -> LoadFolder:
        return LoadFolder(self.folder(table))

    def _by_name(self, table: str) -> DataFrame:
        return self.spark.table(self.sql_name(table)).drop(LOAD_NUMBER)

    def _write(self, table: str, df: DataFrame, label: str) -> Load:
        load = self._loads(table).begin(label)
        df.write.format(self.file_format).save(load.folder.uri)
        return load

    def _scan(self, load: Load, schema: StructType | None = None) -> DataFrame:
        return self.spark.read.load(
            load.folder.uri, format=self.file_format, schema=schema
        )

    def _create_schema(self, table: str) -> None:
        layer = table.partition(".")[0]
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.sql_name(layer)} "
            f"LOCATION {(self.root / layer).quoted}"
        )

    def _point_at(self, table: str, load: Load, schema: StructType) -> None:
        """Register the table in the catalog with a single full load as its location."""
        name = self.sql_name(table)
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {load.folder.quoted}")
            if to_column_ddl(self.spark.table(name).schema) != to_column_ddl(schema):
                self.spark.sql(f"DROP TABLE {name}")
        if not self.spark.catalog.tableExists(name):
            self._create_schema(table)
            self.spark.sql(
                f"CREATE EXTERNAL TABLE {name} ({to_column_ddl(schema)}) "
                f"USING {self.file_format} LOCATION {load.folder.quoted}"
            )
        self._registered_up_to[table] = load.number

    def _list_loads(self, table: str, loads: list[Load], schema: StructType) -> None:
        """Register the table in the catalog with one partition per load."""
        name = self.sql_name(table)
        if loads[0].label == FULL_LOAD:
            # The catalog entry may still point to only the full load, or to superseded loads.
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self._registered_up_to.pop(table, None)
        if self.spark.catalog.tableExists(name):
            existing_columns = self.spark.table(name).columns
            new_fields = StructType(
                [field for field in schema if field.name not in existing_columns]
            )
            if new_fields:
                self.spark.sql(
                    f"ALTER TABLE {name} ADD COLUMNS ({to_column_ddl(new_fields)})"
                )
        else:
            self._create_schema(table)
            self.spark.sql(
                f"CREATE EXTERNAL TABLE {name} ({to_column_ddl(schema)}, {LOAD_NUMBER} int) "
                f"USING {self.file_format} PARTITIONED BY ({LOAD_NUMBER}) "
                f"LOCATION {self.folder(table).quoted}"
            )
        partition_specs = " ".join(
            f"PARTITION ({LOAD_NUMBER} = {load.number}) LOCATION {load.folder.quoted}"
            for load in loads
            if load.number > self._registered_up_to.get(table, 0)
        )
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")
        self._registered_up_to[table] = loads[-1].number
