"""Tests for streaming table contents between micro-batches and after a mid-batch crash."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit
from pyspark.sql.conf import RuntimeConfig

from dealtrail.jobs.retention import find_expired_paths
from dealtrail.queries import CUTOFF
from dealtrail.queries.definitions import load_sql
from dealtrail.schemas import ARRIVAL_ORDER, STAGED_EVENT_SCHEMA
from dealtrail.session import clone_session
from dealtrail.sources import inputs
from dealtrail.sources.frames import read_folders, stream_files
from dealtrail.sources.lease import ConcurrentRunError
from dealtrail.sources.scratch import create_scratch_dir
from dealtrail.streaming import deal_history
from dealtrail.streaming.cleaning import StreamingSilver, QualityMonitor
from dealtrail.streaming.deal_state import (
    LatestDealState,
    StreamingForecast,
    SlidingWindowWins,
)
from dealtrail.streaming.live_table import StreamingTable
from dealtrail.streaming.replay import replay
from dealtrail.streaming.sequences import IdleAlerts, StreamingTransitions, QuoteToWin
from tests.builders import (
    at,
    event,
    add_arrival_metadata,
    payload,
    records,
    collect_sorted_rows,
    staged,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql


class MicroBatchFeeder:
    """Feeds a streaming job one micro-batch at a time."""

    def __init__(self, job: StreamingTable, build_batch=staged):
        self.job, self.build = job, build_batch
        self.spark = job.folder.spark
        self.inbox = create_scratch_dir(self.spark).uri
        self.next_offset = 0

    def deliver(self, *rows, crash: bool = False) -> None:
        """With `crash`, the job fails once between writing the batch and committing its checkpoint."""
        batch_df = self.build(self.spark, *rows, first_offset=self.next_offset)
        self.next_offset += len(rows)
        batch_df.write.mode("append").parquet(self.inbox)
        stream_df = self.spark.readStream.schema(batch_df.schema).parquet(self.inbox)
        if crash:
            self._crash(stream_df)
        self.job.run(stream_df)

    def _crash(self, stream_df) -> None:
        original_store = self.job.store

        def store_then_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise InterruptedError

        with mock.patch.object(self.job, "store", store_then_fail):
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                self.job.run(stream_df)


def test_deduplication_keeps_earliest_record_even_if_read_last(folder):
    feeder = MicroBatchFeeder(StreamingSilver(folder), records)
    feeder.next_offset = 5000
    feeder.deliver(payload(owner="later"), payload(event_id=None))
    feeder.next_offset = 0
    feeder.deliver(payload(owner="earlier"), payload(event_id=None), crash=True)
    stored_rows = collect_sorted_rows(feeder.job.read(), "event_id", "owner")
    assert stored_rows == [(None, "ana"), (None, "ana"), ("e1", "earlier")]


def test_hourly_quality_alert_fires_only_above_five_percent_flagged(folder):
    def build_single_hour_batch(spark, *payloads, first_offset):
        df = records(spark, *payloads, first_offset=first_offset)
        return df.withColumn("record_timestamp", lit(at(0.5)))

    metric_columns = ["record_count", "flagged_records", "malformed_json", "is_alert"]
    feeder = MicroBatchFeeder(QualityMonitor(folder), build_single_hour_batch)
    feeder.deliver(*19 * [payload()], "")
    assert collect_sorted_rows(feeder.job.read(), *metric_columns) == [
        (20, 1, 1, False)
    ]
    feeder.deliver(payload(new_stage=None), crash=True)
    assert collect_sorted_rows(feeder.job.read(), *metric_columns) == [(21, 2, 1, True)]


def test_late_event_does_not_overwrite_newer_state(folder):
    feeder = MicroBatchFeeder(LatestDealState(folder))
    feeder.deliver(event("a", 900, "Quoted>Won", deal_owner=None))
    feeder.deliver(event("a", 0, "Enquiry"), event(None, 0, "Enquiry"), crash=True)
    state = collect_sorted_rows(
        feeder.job.read(), "deal_stage", "deal_owner", "first_event_at", "event_count"
    )
    assert state == [("Won", None, at(0), 2)]


def test_far_future_event_does_not_close_earlier_windows(folder):
    feeder = MicroBatchFeeder(SlidingWindowWins(folder))
    feeder.deliver(event("a", 1, "Quoted>Won"), event("b", 90_000, "Enquiry"))
    feeder.deliver(
        event("c", 2, "Quoted>Won"), event("d", None, "Quoted>Won"), crash=True
    )
    assert collect_sorted_rows(
        feeder.job.read().where("wins > 0"), "wins", "won_value"
    ) == 7 * [(2, 200)]


def test_stage_change_retracts_deal_value_from_previous_group(folder):
    def collect_forecast():
        return collect_sorted_rows(
            feeder.job.read(), "deal_stage", "deal_count", "weighted_value"
        )

    feeder = MicroBatchFeeder(StreamingForecast(folder))
    feeder.deliver(event("a", 1, "Enquiry"), event("b", 1, "Enquiry"))
    assert collect_forecast() == [("Enquiry", 2, 20)]
    won = event("a", 5, "Enquiry>Won", deal_value=200)
    lost = event("b", 5, "Enquiry>Lost")
    feeder.deliver(won, lost, crash=True)
    assert collect_forecast() == [("Won", 1, 140)]
    feeder.deliver(event("a", 3, "Enquiry>Quoted"), crash=True)
    assert collect_forecast() == [("Won", 1, 140)]


def test_late_transition_updates_hours_in_stage_of_next_transition(folder):
    def collect_hours_in_stage():
        return collect_sorted_rows(feeder.job.read(), "to_stage", "hours_in_stage")

    feeder = MicroBatchFeeder(StreamingTransitions(folder))
    feeder.deliver(
        event("a", 30, "Quoted>Won"), event("a", 50, "Won>Invoiced"), crash=True
    )
    assert collect_hours_in_stage() == [("Invoiced", 20), ("Won", None)]
    feeder.deliver(event("a", 0, "Enquiry"))
    assert collect_hours_in_stage() == [("Invoiced", 20), ("Won", 30)]
    feeder.deliver(event("a", 12, "Enquiry>Quoted"), crash=True)
    assert collect_hours_in_stage() == [("Invoiced", 20), ("Quoted", 12), ("Won", 18)]


def test_quote_matches_first_win_regardless_of_arrival_order(folder):
    def collect_hours_to_win():
        return [
            hours
            for _, hours in collect_sorted_rows(
                feeder.job.read(), "quoted_at", "hours_to_win"
            )
        ]

    feeder = MicroBatchFeeder(QuoteToWin(folder))
    feeder.deliver(event("a", 400, "Quoted>Won"))
    feeder.deliver(
        *(event("a", hours, "Enquiry>Quoted") for hours in (63, 64, 400, 401))
    )
    assert collect_hours_to_win() == [None, 336, 0, None]
    feeder.deliver(event("a", 100, "Quoted>Won"), crash=True)
    assert collect_hours_to_win() == [37, 36, 0, None]


def test_idle_alerts_fire_on_timeout_then_close_or_retract(folder):
    def collect_alerts():
        return collect_sorted_rows(
            feeder.job.read(), "deal_id", "idle_since", "resumed_at"
        )

    feeder = MicroBatchFeeder(IdleAlerts(folder, until=at(1000)))
    feeder.deliver(
        event("a", 0, "Enquiry"), event("b", 1, "Enquiry"), event("c", 2, "Enquiry>Won")
    )
    assert (feeder.job.advance(at(168)), collect_alerts()) == (0, [])
    assert (feeder.job.advance(at(169)), collect_alerts()) == (1, [("a", at(0), None)])

    feeder.deliver(event("a", 200, "Enquiry>Lost", _kafka_timestamp=at(200)))
    assert collect_alerts() == [("a", at(0), at(200)), ("b", at(1), None)]
    feeder.deliver(event("a", 100, "=Enquiry", _kafka_timestamp=at(201)), crash=True)
    assert collect_alerts() == [("b", at(1), None)]
    assert collect_sorted_rows(feeder.job.read(), "idle_hours") == [(999,)]


def test_stream_does_not_modify_session_conf(folder):
    with mock.patch.object(RuntimeConfig, "set", side_effect=AssertionError):
        MicroBatchFeeder(SlidingWindowWins(folder)).deliver(event("a", 1, "Enquiry"))


def test_event_log_stays_append_only_across_forty_batches(spark):
    session = clone_session(spark, {"spark.sql.shuffle.partitions": "1"})
    job = StreamingForecast(create_scratch_dir(session))
    source_dir = create_scratch_dir(session)
    events = staged(
        spark, *(event("a", 20 * n, "=Enquiry", deal_value=n) for n in range(40))
    )
    events.coalesce(1).write.option("maxRecordsPerFile", 1).mode("append").parquet(
        source_dir.uri
    )
    job.run(stream_files(source_dir, STAGED_EVENT_SCHEMA, maxFilesPerTrigger="1"))
    assert len(job.log.glob("day=*/part-*")) == 40
    assert collect_sorted_rows(spark.read.parquet(job.log.uri), "batch_id") == [
        (n,) for n in range(40)
    ]
    assert collect_sorted_rows(job.read(), "deal_count", "total_value") == [(1, 39)]


def test_batch_reads_only_day_partitions_near_its_events(folder):
    def count_partitions_read(*events):
        with mock.patch.object(
            deal_history, "read_folders", wraps=read_folders
        ) as mock_read:
            feeder.deliver(*events)
        return sum(len(call.args[1]) for call in mock_read.mock_calls)

    feeder = MicroBatchFeeder(StreamingTransitions(folder))
    assert (
        count_partitions_read(
            *(event("a", 24 * day, "Enquiry>Quoted") for day in range(50))
        )
        == 0
    )
    assert count_partitions_read(event("new", 24 * 50, "Enquiry")) == 0
    assert count_partitions_read(event("a", 24 * 60, "Quoted>Won")) == 2
    assert count_partitions_read(event("a", 24 * 47.5, "Quoted>Enquiry")) == 5


@pytest.mark.parametrize("arrival_hours", [30 * [0], [*range(29), 900_000]])
def test_replay_balances_batches_with_tied_or_outlier_arrival_times(
    spark, folder, tmp_path, arrival_hours
):
    rows = (
        event("a", n, "Enquiry", _kafka_timestamp=at(h))
        for n, h in enumerate(arrival_hours)
    )
    data_dir = write_tables(tmp_path, staged_deal_events=add_arrival_metadata(rows))
    job = StreamingTransitions(folder)
    replay(
        inputs.get_table_path(spark, data_dir, "staged_deal_events"),
        STAGED_EVENT_SCHEMA,
        ARRIVAL_ORDER,
        job,
    )
    batch_sizes = spark.read.parquet(job.log.uri).groupBy("batch_id").count()
    assert collect_sorted_rows(batch_sizes) == [(0, 10), (1, 10), (2, 10)]


def test_long_running_stream_processes_batches_and_blocks_concurrent_runs(
    spark, folder
):
    job = LatestDealState(folder)
    source_uri = create_scratch_dir(spark).uri
    stream_df = spark.readStream.schema(staged(spark).schema).parquet(source_uri)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, stream_df, every="100 milliseconds")
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for hours, transition in enumerate(["Enquiry", "Enquiry>Won"]):
                batch_df = staged(
                    spark, event("a", hours, transition), first_offset=hours
                )
                batch_df.write.mode("append").parquet(source_uri)
                query.processAllAvailable()
            with pytest.raises(ConcurrentRunError):
                job.run(stream_df)
        finally:
            query.stop()
    assert collect_sorted_rows(job.read(), "deal_stage", "event_count") == [("Won", 2)]


@pytest.mark.parametrize(
    ("make_job", "definition"),
    [
        (StreamingForecast, "stream_revenue_forecast"),
        (partial(IdleAlerts, until=CUTOFF), "stream_idle_alerts"),
    ],
)
def test_result_is_independent_of_batch_boundaries_and_compaction(
    spark, awkward_dir, folder, make_job, definition
):
    """The source files are streamed in place and contain events in arbitrary order."""
    job = make_job(folder)
    shuffled_dir = create_scratch_dir(spark) / "events"
    inputs.read_staged_events(spark, awkward_dir).repartition(6).write.parquet(
        shuffled_dir.uri
    )
    replay(shuffled_dir, STAGED_EVENT_SCHEMA, ARRIVAL_ORDER, job, batches=5)
    assert len(folder.glob("checkpoint/commits/[0-9]*")) >= 5
    if isinstance(job, IdleAlerts):
        job.compact()
    assert_same_rows(job.read(), run_sql(load_sql(definition), awkward_dir))

    expired_dirs = {path.name for path in find_expired_paths(folder)}
    active_dirs = {file.split("/")[-2] for file in job.read().inputFiles()}
    assert expired_dirs and expired_dirs.isdisjoint(active_dirs)
