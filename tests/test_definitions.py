"""Test that each query matches its reference SQL on both sample and edge-case data."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files

import pyarrow as pa
import pytest

from dealtrail import queries
from dealtrail.operators.skew import MIN_SLICE_ROWS_SETTING
from dealtrail.queries.definitions import load_sql
from tests.comparison import assert_same_rows, get_physical_plan, run_sql

# The reference SQL cannot reproduce the ingestion timestamp or the exact JSON formatting.
EXCLUDED_COLUMNS = ("_ingested_at", "record_value")

UNSCALABLE_OPERATORS = "CartesianProduct|NestedLoopJoin|EvalPython"


def discover_query_params() -> list:
    modules = [
        importlib.import_module(f"{queries.__name__}.{module.name}")
        for module in pkgutil.iter_modules(queries.__path__)
    ]
    return [
        pytest.param(function, id=name)
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and (files(queries) / "sql" / f"{name}.sql").is_file()
    ]


def outcome_of(query, session, data_dir: str) -> tuple[str, pa.Table]:
    result_df = query(session, data_dir).drop(*EXCLUDED_COLUMNS)
    return get_physical_plan(result_df), result_df.toArrow()


@pytest.fixture(scope="module")
def data_dirs(sample_data, awkward_dir) -> dict[str, str]:
    return {"sample": str(sample_data / "sf0.01"), "awkward": awkward_dir}


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dirs) -> Iterator[dict[str, Future]]:
    """Run the selected test cases in a thread pool, since query planning dominates their runtime.

    The edge-case session treats keys with only a few rows as skewed and disables automatic
    broadcast joins, so small inputs exercise the same code paths as large tables.
    """
    sessions = {"sample": spark, "awkward": spark.newSession()}
    sessions["awkward"].conf.set(MIN_SLICE_ROWS_SETTING, "2")
    sessions["awkward"].conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def submit_query(query, tables: str) -> Future:
        return pool.submit(outcome_of, query, sessions[tables], data_dirs[tables])

    cases = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(4) as pool:
        yield {case.name: submit_query(**case.callspec.params) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("query", discover_query_params())
def test_query_matches_reference_sql(request, outcomes, data_dirs, query, tables):
    plan, actual = outcomes[request.node.name].result()
    assert not re.search(UNSCALABLE_OPERATORS, plan)
    assert_same_rows(actual, run_sql(load_sql(query.__name__), data_dirs[tables]))
