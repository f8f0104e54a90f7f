"""Scratch storage for multi-step jobs in which each step may shuffle the entire corpus."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from dealtrail.session import clone_session
from dealtrail.sources.scratch import ScratchDir

_SPARK_CONF = {
    # Shuffle files are not needed for recovery once a step's output is on shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "32m",
}

# Rows can be megabytes in size, and both the writer and reader buffer a full row group in memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Workspace(ScratchDir):
    """Scratch directory that limits executor disk usage to the current step's shuffle files."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        self._session = clone_session(spark, _SPARK_CONF)

    def materialize(self, df: DataFrame) -> DataFrame:
        output_uri = (self.folder / uuid.uuid4().hex).uri
        # A union runs in its first input's session, so this rebinds `df` to the cloned session.
        empty_df = self._session.range(1).limit(0).select()
        rebound_df = empty_df.unionByName(df, allowMissingColumns=True)
        rebound_df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(output_uri)
        return df.sparkSession.read.schema(df.schema).parquet(output_uri)


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize `df` in a new `Workspace`, keeping the files for lazily evaluated results."""
    return Workspace(df.sparkSession).materialize(df)
