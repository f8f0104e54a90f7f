"""Working storage that outlives any executor, under the cluster's `spark.checkpoint.dir`."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dealtrail.sources.paths import SharedPath

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


class ScratchDir:
    """A new temporary directory accessible to all executors.

    It is deleted when its `with` block exits or, if used without one, when the application exits.
    """

    def __init__(self, spark: SparkSession):
        self.folder = (
            SharedPath(spark, _resolve_shared_root(spark))
            / f"dealtrail_{uuid.uuid4().hex}"
        )
        self._remove = self.folder.make_temporary_folder()

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove()

    def materialize(self, df: DataFrame, **options: str) -> DataFrame:
        """Write a DataFrame to Parquet and read it back so it can be reused without recomputation.

        This truncates the lineage, survives executor loss, and gives the optimizer accurate size
        statistics. `options` are passed to the Parquet writer.
        """
        output_path = (self.folder / uuid.uuid4().hex).uri
        df.write.options(**options).parquet(output_path)
        return self.folder.spark.read.schema(df.schema).parquet(output_path)


def create_scratch_dir(spark: SparkSession) -> SharedPath:
    """Create a scratch directory kept until the application exits, for lazily evaluated results."""
    return ScratchDir(spark).folder


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is returned to a caller and evaluated later.

    Like `ScratchDir.materialize`, but the files are always kept until the application exits.
    """
    return ScratchDir(df.sparkSession).materialize(df)


def _resolve_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to Spark's warehouse directory.

    A warehouse on the local file system is only accepted in local mode.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    is_local_mode = sc.master == "local" or sc.master.startswith("local[")
    if warehouse_dir.startswith("file:") and not is_local_mode:
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return warehouse_dir
