"""Helpers for inspecting query plans and I/O metrics, and comparing results with reference SQL."""

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


@dataclass(frozen=True)
class IOMetrics:
    read_rows: int
    shuffled_rows: int
    written_rows: int


def measure_io(spark: SparkSession, action: Callable[[], object]) -> IOMetrics:
    """Run `action` and count the rows read, shuffled and written across all its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # In long sessions Spark evicts skipped stages first, even recent ones. They processed no rows.
    retained_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = [store.lastStageAttempt(stage_id) for stage_id in retained_ids]
    return IOMetrics(
        sum(stage.inputRecords() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.outputRecords() for stage in stages),
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert got == wanted or all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*map(_to_python_values, sorted_table.columns), strict=True))


def _to_python_values(column: pa.ChunkedArray) -> list:
    is_tz_aware = pa.types.is_timestamp(column.type) and column.type.tz
    return (
        column.cast(pa.timestamp("us", "UTC")) if is_tz_aware else column
    ).to_pylist()


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
