import json
import uuid

import pytest

from dealtrail.cli import main
from dealtrail.sources.paths import SharedPath
from dealtrail.streaming.cleaning import StreamingSilver
from tests.builders import event, write_tables


@pytest.fixture
def run(spark, tmp_path):
    placeholder_args = {
        "TOPIC": ["--topic-files", f"{tmp_path}/topic"],
        "WAREHOUSE": [
            "--warehouse",
            f"{tmp_path}/lake",
            "--name",
            f"cli_{uuid.uuid4().hex}",
        ],
    }

    def run_cli(command: str) -> int:
        return main(
            [
                arg
                for token in command.split()
                for arg in placeholder_args.get(token, [token])
            ],
            spark,
        )

    return run_cli


def write_outbox_event(output_dir, event_id: str, amount: float) -> str:
    outbox_fields = {
        "outbox_id": 1,
        "event_id": event_id,
        "owner": "ana",
        "deal_value_rm": amount,
    }
    row = event(event_id, 0, "Enquiry", **outbox_fields)
    return f"{write_tables(output_dir, crm_outbox=[row])}/crm_outbox.parquet"


def test_exit_code_reflects_check_results(run, tmp_path, tmp_path_factory, capsys):
    assert run("check WAREHOUSE") == 1
    assert (
        run(
            f"publish TOPIC --outbox {write_outbox_event(tmp_path_factory.mktemp('crm'), 'e1', 100)}"
        )
        == 0
    )
    for step in (
        "ingest TOPIC",
        "clean",
        "gold --as-of 2024-03-02",
        "check",
        "quarantine",
    ):
        assert run(f"{step} WAREHOUSE") == 0
    assert [run(f"drift WAREHOUSE --as-of 2024-03-0{day}") for day in (2, 3)] == [0, 1]
    assert run(f"export WAREHOUSE --target {tmp_path}/export") == 0
    assert run(f"dashboard --export {tmp_path}/export") == 0
    assert "Leaderboard" in capsys.readouterr().out

    assert (
        run(
            f"publish TOPIC --outbox {write_outbox_event(tmp_path_factory.mktemp('crm'), 'e2', -5)}"
        )
        == 0
    )
    assert run("refresh TOPIC WAREHOUSE --as-of 2024-03-02") == 1
    assert run(f"expired {tmp_path}/lake") == 0
    assert "gold/dim_deals/00000001.full" in capsys.readouterr().out


def test_stream_reads_options_from_connection_file(spark, run, awkward_dir, tmp_path):
    connection_file = tmp_path / "connection.json"
    connection_file.write_text(json.dumps({"pathGlobFilter": "deal_topic.parquet"}))
    source_args = f"--topic-files {awkward_dir} --connection {connection_file}"
    assert run(f"stream-records silver {source_args} --target {tmp_path}/live") == 0
    assert (
        100
        < StreamingSilver(SharedPath(spark, tmp_path / "live")).read().count()
        <= 150
    )


def test_handover_resumes_with_new_catalog_schemas(
    spark, run, tmp_path, tmp_path_factory
):
    for run_number in (1, 2):
        run(
            f"publish TOPIC --outbox {write_outbox_event(tmp_path_factory.mktemp('crm'), f'e{run_number}', 100)}"
        )
        bronze, silver, gold = (f"{layer}_{uuid.uuid4().hex}" for layer in "bsg")
        warehouse_args = (
            f"--warehouse {tmp_path}/lake --schemas {bronze} {silver} {gold}"
        )
        assert run(f"handover TOPIC {warehouse_args} --as-of 2024-03-02") == 0
        table_names = (f"{bronze}.raw_deal_events", f"{gold}.dim_deals")
        assert [spark.table(name).count() for name in table_names] == [
            run_number,
            run_number,
        ]


def test_query_prints_result_or_writes_to_target(
    spark, run, awkward_dir, tmp_path, capsys
):
    command = f"query stages.stage_flow_matrix --data {awkward_dir}"
    assert run(command) == 0
    assert "exit_share" in capsys.readouterr().out
    assert run(f"{command} --target {tmp_path}/flows") == 0
    assert not spark.read.parquet(f"{tmp_path}/flows").isEmpty()
