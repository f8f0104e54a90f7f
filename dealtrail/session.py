"""Spark session setup tuned for these jobs. Job results do not depend on these settings."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Without a shared class loader, each session compiles its own copy of every generated class.
_SHARED_ARTIFACT_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

RECOMMENDED_SETTINGS = {
    # Results do not depend on the time zone, but UTC makes displayed times match day boundaries.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one lets readers skip row groups on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of each expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The default equals the broadcast threshold, so joins that need a Bloom filter never get one.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "512m",
    **_SHARED_ARTIFACT_SETTINGS,
}

# For streaming queries whose per-deal state outgrows the executor heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "dealtrail", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Master, memory, shuffle partitions and `spark.checkpoint.dir` are left to the cluster."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the caller's config plus overrides, leaving the original unchanged."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A builder may have left application-level settings in the session, where they are no-ops.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    for name, value in {**_SHARED_ARTIFACT_SETTINGS, **settings}.items():
        session.conf.set(name, value)
    return session
