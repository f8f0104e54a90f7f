"""Small internal tables, such as job progress, that need no primary key or catalog entry."""

from pyspark.sql import DataFrame

from dealtrail.sources.frames import read_folders
from dealtrail.sources.loads import FULL_LOAD, LoadFolder
from dealtrail.sources.paths import SharedPath


class AtomicTable:
    """A Parquet table that supports atomic appends and overwrites."""

    def __init__(self, table_dir: SharedPath, schema: str):
        self.spark = table_dir.spark
        self.loads = LoadFolder(table_dir)
        self.schema = schema

    def read(self) -> DataFrame:
        return read_folders(
            self.spark, [load.folder for load in self.loads.live()], self.schema
        )

    def append(self, df: DataFrame) -> None:
        self._write(df, "added")

    def replace(self, df: DataFrame) -> None:
        self._write(df, FULL_LOAD)

    def replace_once(self, df: DataFrame, idempotency_key: str) -> None:
        """Overwrite the table unless a write with this idempotency key is already committed."""
        if not self.loads.committed(f"{FULL_LOAD}-{idempotency_key}"):
            self._write(df, f"{FULL_LOAD}-{idempotency_key}")

    def was_replaced_for(self, idempotency_key: str) -> bool:
        return bool(self.loads.committed(f"{FULL_LOAD}-{idempotency_key}"))

    def _write(self, df: DataFrame, label: str) -> None:
        load = self.loads.begin(label)
        df.write.parquet(load.folder.uri)
        load.commit()
