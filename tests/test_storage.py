import os
import time
import uuid
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, expr, lit

from dealtrail.jobs.retention import find_expired_paths
from dealtrail.session import clone_session
from dealtrail.sources.frames import create_literal_df
from dealtrail.sources.keyed_table import UpsertTable
from dealtrail.sources.lease import ConcurrentRunError, exclusive_run
from dealtrail.sources.paths import SharedPath
from dealtrail.sources.plain_table import AtomicTable
from dealtrail.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    ScratchDir,
    materialize,
    create_scratch_dir,
)
from dealtrail.sources.warehouse import MissingTableError, Warehouse
from tests.builders import collect_sorted_rows

KEY_VALUE_SCHEMA = "k string, v int"


def fail_on_negative_values(df):
    return df.withColumn("v", expr("if(v < 0, raise_error('planned'), v)"))


def reopen_in_new_catalog(warehouse: Warehouse) -> Warehouse:
    name = f"other_{uuid.uuid4().hex}"
    return Warehouse(warehouse.spark, warehouse.root, name, warehouse.file_format)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, KEY_VALUE_SCHEMA)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_replace_keeps_table_name_and_allows_schema_change(
    spark, tmp_path, pairs, file_format
):
    warehouse = Warehouse(
        spark, tmp_path / "it's here", f"shapes_{file_format}", file_format
    )
    first_version_df = warehouse.replace("gold.t", pairs(("a", 1)))
    warehouse.replace("gold.t", pairs(("b", 2)))
    assert collect_sorted_rows(spark.table(warehouse.sql_name("gold.t"))) == [("b", 2)]
    warehouse.replace("gold.t", spark.range(1))
    assert collect_sorted_rows(reopen_in_new_catalog(warehouse).read("gold.t")) == [
        (0,)
    ]
    assert collect_sorted_rows(first_version_df) == [("a", 1)]


def test_failed_write_preserves_last_committed_version(warehouse, pairs):
    warehouse.replace("gold.t", pairs(("a", 1)))
    with pytest.raises(PySparkException, match="planned"):
        warehouse.replace(
            "gold.t", fail_on_negative_values(materialize(pairs(("b", 2), ("c", -1))))
        )
    assert collect_sorted_rows(warehouse.read("gold.t")) == [("a", 1)]
    assert collect_sorted_rows(reopen_in_new_catalog(warehouse).read("gold.t")) == [
        ("a", 1)
    ]


def test_reader_sees_later_commits_from_another_session(warehouse, pairs):
    reader = reopen_in_new_catalog(warehouse)
    with pytest.raises(MissingTableError):
        reader.read("gold.t")
    for value in (1, 2):
        warehouse.replace("gold.t", pairs(("a", value)))
        assert collect_sorted_rows(reader.read("gold.t")) == [("a", value)]


def test_append_is_idempotent_per_label_and_evolves_schema_without_rewrite(
    warehouse, pairs
):
    warehouse.append("bronze.t", pairs(("a", 1)), "first")
    old_files = set(warehouse.read("bronze.t").inputFiles())
    for _ in range(2):
        warehouse.append(
            "bronze.t", pairs(("b", 2)).withColumn("extra", lit(7)), "second"
        )
    warehouse.append("bronze.t", pairs(("c", 3)), "third")

    expected = [("a", 1, None), ("b", 2, 7), ("c", 3, None)]
    assert collect_sorted_rows(warehouse.read("bronze.t")) == expected
    assert (
        collect_sorted_rows(reopen_in_new_catalog(warehouse).read("bronze.t"))
        == expected
    )
    assert old_files < set(warehouse.read("bronze.t").inputFiles())
    assert collect_sorted_rows(
        warehouse.read_loads("bronze.t", after=1, through=2)
    ) == [("b", 2, 7)]


def test_append_rejects_column_type_change(warehouse, pairs):
    warehouse.append("bronze.t", pairs(("a", 1)), "first")
    with pytest.raises(TypeError, match="'v'"):
        warehouse.append(
            "bronze.t", pairs(("b", 2)).withColumn("v", lit(2.5)), "second"
        )


def test_append_rejects_reserved_full_load_label(warehouse, pairs):
    warehouse.append("bronze.t", pairs(("a", 1)), "first")
    with pytest.raises(ValueError, match="full"):
        warehouse.append("bronze.t", pairs(("b", 2)), "full")


def test_compaction_preserves_upserts_and_deletes(folder, pairs):
    table = UpsertTable(folder, KEY_VALUE_SCHEMA, ["k"], buckets=3)
    expected = {}
    batches = [
        {"a": 1, None: 2},
        {"a": 3, "b": 4},
        {None: 5, "b": 0},
        {"b": 6, "a": 0},
        {"c": 7},
    ]
    for batch in batches:
        table.upsert(pairs(*batch.items()).withColumn("_deleted", col("v") == 0))
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert dict(collect_sorted_rows(table.read())) == expected
        if len(table.loads.live()) == 3:
            table.compact()
            assert len(table.loads.live()) == 1
    table = UpsertTable(folder, KEY_VALUE_SCHEMA, ["k"], buckets=5)
    table.upsert(pairs(("c", 7)))
    assert collect_sorted_rows(table.lookup(pairs((None, 0), ("a", 0), ("c", 0)))) == [
        (None, 5),
        ("c", 7),
    ]


def test_filtered_read_does_not_return_superseded_rows(folder, pairs):
    table = UpsertTable(folder, KEY_VALUE_SCHEMA, ["k"])
    table.upsert(pairs(("a", 1), ("b", 1)))
    table.upsert(pairs(("a", 2)))
    assert collect_sorted_rows(table.read().where("v = 1")) == [("b", 1)]
    assert collect_sorted_rows(table.read(narrow=lambda df: df.where("k = 'a'"))) == [
        ("a", 2)
    ]


def test_empty_or_failed_upsert_leaves_table_unchanged(folder, pairs):
    table = UpsertTable(folder, KEY_VALUE_SCHEMA, ["k"])
    table.upsert(pairs(("a", 1)))
    load_uris = [load.folder.uri for load in table.loads.live()]

    assert table.upsert(pairs()) == 0
    with pytest.raises(PySparkException, match="planned"):
        table.upsert(fail_on_negative_values(materialize(pairs(("a", 2), ("b", -1)))))
    assert [load.folder.uri for load in table.loads.live()] == load_uris


def test_atomic_table_replace_once_is_idempotent_per_key(folder, pairs):
    table = AtomicTable(folder, KEY_VALUE_SCHEMA)
    table.append(pairs(("a", 1)))
    for value in (2, 9):
        table.replace_once(pairs(("b", value)), "batch-0")
    table.append(pairs(("c", 3)))
    assert collect_sorted_rows(table.read()) == [("b", 2), ("c", 3)]


def test_replace_and_append_can_be_interleaved(warehouse, pairs):
    for value in (1, 2):
        warehouse.replace("silver.t", pairs(("a", value)))
        assert collect_sorted_rows(warehouse.read("silver.t")) == [("a", value)]
        warehouse.append("silver.t", pairs(("b", value)), f"more-{value}")
        for reader in (warehouse, reopen_in_new_catalog(warehouse)):
            assert collect_sorted_rows(reader.read("silver.t")) == [
                ("a", value),
                ("b", value),
            ]


def test_only_superseded_and_abandoned_directories_expire(warehouse, pairs):
    warehouse.append("bronze.t", pairs(("a", 1)), "first")
    warehouse.append("bronze.t", pairs(("b", 2)), "second")
    superseded = warehouse.draft("gold.t", pairs(("a", 1)))
    warehouse.publish(superseded)
    abandoned = warehouse.draft("gold.t", pairs(("b", 2)))
    warehouse.replace("gold.t", pairs(("c", 3)))
    warehouse.draft("gold.t", pairs(("being checked", 4)))
    expired_dirs = {path.name for path in find_expired_paths(warehouse.root)}
    assert expired_dirs == {superseded.load.folder.name, abandoned.load.folder.name}


def test_lease_blocks_concurrent_runs_until_holder_exits(folder):
    with pytest.raises(ZeroDivisionError), exclusive_run(folder, lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(ConcurrentRunError), exclusive_run(folder, lease_seconds=2):
            pass
        raise ZeroDivisionError
    with exclusive_run(folder):
        pass


def test_stale_lease_is_ignored_but_not_deleted(spark, tmp_path):
    stale_lease = tmp_path / "_leases" / "killed"
    stale_lease.parent.mkdir()
    stale_lease.touch()
    os.utime(stale_lease, (0, 0))
    with exclusive_run(SharedPath(spark, tmp_path)):
        pass
    assert stale_lease.exists()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_dir_is_deleted_on_exit_and_rejects_existing_directory(spark, folder):
    with ScratchDir(spark) as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
    assert not scratch.folder.exists()
    with pytest.raises(FileExistsError):
        folder.make_temporary_folder()


def test_scratch_dir_requires_shared_storage_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "file:/home/someone/spark-warehouse"}
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        create_scratch_dir(SimpleNamespace(conf=conf, sparkContext=spark_context))


def test_cloned_session_inherits_conf_without_modifying_parent(spark):
    session_options = {"spark.driver.memory": "1g", "spark.sql.shuffle.partitions": "3"}
    parent = SparkSession(
        spark.sparkContext, spark.newSession()._jsparkSession, session_options
    )
    cloned = clone_session(parent, {"spark.sql.ansi.enabled": "false"})
    assert cloned.conf.get("spark.sql.shuffle.partitions") == "3"
    assert [
        session.conf.get("spark.sql.ansi.enabled") for session in (cloned, parent)
    ] == ["false", "true"]
