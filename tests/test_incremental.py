"""Test that incremental merges match full rebuilds, write only changes and recover from crashes."""

from datetime import date
from unittest import mock

import pytest
from pyspark import TaskContext

from dealtrail.jobs.incremental import (
    IncrementalDimension,
    IncrementalSilver,
    IncrementalSnapshot,
    IncrementalTransitions,
    merge_history,
)
from dealtrail.jobs.incremental_refresh import IncrementalRefresh
from dealtrail.jobs.ingest import backfill
from dealtrail.plans import history, marts, silver
from dealtrail.session import clone_session
from dealtrail.sources import inputs
from dealtrail.sources.loads import Load
from dealtrail.sources.plain_table import AtomicTable
from dealtrail.sources.scratch import materialize, create_scratch_dir
from dealtrail.sources.topics import FileTopic
from dealtrail.tables import BRONZE, FORECAST, gold
from tests.builders import bronze, event, payload, collect_sorted_rows, staged
from tests.comparison import assert_same_rows, measure_io


def march_date(day: int) -> date:
    return date(2024, 3, day)


def simulate_uncommitted_write(write_fn, *args) -> None:
    """Run a write that fails after writing its data files but before committing them."""
    with mock.patch.object(Load, "commit", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            write_fn(*args)


def test_silver_merge_upserts_only_new_events_and_strictly_earlier_duplicates(
    spark, folder
):
    table = IncrementalSilver(folder)
    assert table.merge(bronze(spark, payload(owner="middle"), "", first_offset=10)) == 2
    assert table.merge(bronze(spark, payload(owner="later"), first_offset=20)) == 0

    increment_df = bronze(spark, payload(owner="earlier"), payload(event_id="e2"))
    simulate_uncommitted_write(table.merge, increment_df)
    assert collect_sorted_rows(table.read(), "owner") == [(None,), ("middle",)]
    assert [table.merge(increment_df), table.merge(increment_df)] == [2, 0]
    assert collect_sorted_rows(table.read(), "owner") == [
        (None,),
        ("ana",),
        ("earlier",),
    ]


def test_silver_merge_records_changed_deals_without_extra_copy_of_increment(
    spark, folder
):
    table = IncrementalSilver(folder / "silver")
    changed_deals = AtomicTable(folder / "changed", "deal_id string")
    table.merge(
        bronze(spark, payload(event_id="e0", deal_id="loses"), first_offset=500)
    )
    payloads = [payload(event_id=f"e{i}", deal_id="gains") for i in range(100)]

    io_metrics = measure_io(
        spark, lambda: table.merge(bronze(spark, *payloads), changed_deals)
    )
    assert len(payloads) <= io_metrics.written_rows < 3 * len(payloads)
    assert collect_sorted_rows(changed_deals.read()) == [("gains",), ("loses",)]
    assert collect_sorted_rows(table.read(), "deal_id") == [("gains",)] * len(payloads)


def test_late_event_can_remove_versions_without_rewriting_other_deals(spark, folder):
    events_df = staged(
        spark,
        event("a", 0, "Enquiry", deal_value=100),
        event("a", 9, "=Enquiry", deal_value=200),
        event("b", 0, "Enquiry"),
    )
    late_df = staged(spark, event("a", 5, "=Enquiry", deal_value=None), first_offset=3)
    all_events_df = events_df.union(late_df)
    table = IncrementalDimension(folder)
    table.rebuild(events_df)

    simulate_uncommitted_write(table.merge, late_df, all_events_df)
    assert_same_rows(table.read(), history.build_deal_dimension(events_df))
    assert [
        table.merge(late_df, all_events_df),
        table.merge(late_df, all_events_df),
    ] == [2, 0]
    assert_same_rows(table.read(), history.build_deal_dimension(all_events_df))
    assert table.read().count() == 2


def test_merge_above_broadcast_threshold_does_not_shuffle_unchanged_deals(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"})
    changed_ids = ["a", "", None]
    unchanged_ids = [f"deal {i}" for i in range(200)]
    created_events = [
        event(deal_id, 0, "Enquiry") for deal_id in changed_ids + unchanged_ids
    ]
    quoted_events = [
        event(deal_id, 5, "Enquiry>Quoted") for deal_id in [*changed_ids, "new"]
    ]
    events_df = materialize(staged(session, *created_events, *quoted_events))
    increment_df = events_df.where("new_stage = 'Quoted'")
    table = IncrementalDimension(create_scratch_dir(session))
    table.rebuild(events_df.where("new_stage = 'Enquiry'"))

    assert (
        0
        < measure_io(spark, lambda: table.merge(increment_df, events_df)).shuffled_rows
        < len(unchanged_ids)
    )
    assert table.merge(increment_df, events_df) == 0
    assert_same_rows(table.read(), history.build_deal_dimension(events_df))


@pytest.mark.usefixtures("tiny_slices")
def test_task_retries_do_not_lose_or_duplicate_rows(spark, awkward_dir, folder):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    events_df = inputs.read_staged_events(spark, awkward_dir)
    expected_df = history.build_deal_dimension(events_df)
    table = IncrementalDimension(folder)
    rows_written = table.rebuild(
        events_df.mapInArrow(fail_on_first_attempt, events_df.schema)
    )
    assert rows_written == expected_df.count()
    assert_same_rows(table.read(), expected_df)


def test_snapshot_writes_only_new_and_restated_partitions(spark, folder):
    events = [
        event("a", 0, "Enquiry"),
        event("a", 72, "Quoted>Won"),
        event("a", 30, "Enquiry>Quoted"),
    ]
    before_df, after_df = (
        history.build_deal_dimension(staged(spark, *events[:n])) for n in (2, 3)
    )
    snapshot = IncrementalSnapshot(folder)
    snapshot.update(before_df, march_date(4))
    old_partitions = snapshot.day_folders()

    simulate_uncommitted_write(snapshot.update, after_df, march_date(5))
    assert snapshot.day_folders() == old_partitions
    assert snapshot.update(after_df, march_date(5)) == {
        march_date(2): 1,
        march_date(3): 1,
        march_date(5): 1,
    }
    assert snapshot.update(after_df, march_date(5)) == {}

    assert_same_rows(
        snapshot.read(), history.build_daily_snapshot(after_df, march_date(5))
    )
    assert snapshot.read(since=march_date(4)).count() == 2
    unchanged_partitions = snapshot.day_folders().items() & old_partitions.items()
    assert sorted(day for day, _ in unchanged_partitions) == [
        march_date(1),
        march_date(4),
    ]
    expired_paths = {
        f"{path.parent.name}/{path.name}" for path in snapshot.expired_days()
    }
    assert old_partitions[march_date(2)] in expired_paths
    assert expired_paths.isdisjoint(snapshot.day_folders().values())


def test_snapshot_drops_partitions_emptied_by_late_event(spark, folder):
    events = [
        event("a", 0, "Enquiry"),
        event("b", 48, "Enquiry"),
        event("a", None, "Enquiry"),
    ]
    snapshot = IncrementalSnapshot(folder)
    for num_events in (2, 3):
        snapshot.update(
            history.build_deal_dimension(staged(spark, *events[:num_events])),
            march_date(3),
        )
    assert collect_sorted_rows(snapshot.read(), "snapshot_date", "deal_id") == [
        (march_date(3), "b")
    ]


def test_snapshot_shuffles_date_ranges_instead_of_daily_rows(spark, folder):
    events = [event(f"deal {i}", 0, "Enquiry") for i in range(100)]
    dimension_df = materialize(history.build_deal_dimension(staged(spark, *events)))
    snapshot = IncrementalSnapshot(folder)

    io_metrics = measure_io(
        spark, lambda: snapshot.update(dimension_df, march_date(31))
    )
    assert len(events) <= io_metrics.shuffled_rows < 2 * len(events)
    assert sorted(snapshot.day_folders()) == [march_date(day) for day in range(1, 32)]
    assert_same_rows(
        snapshot.read(), history.build_daily_snapshot(dimension_df, march_date(31))
    )


def test_incremental_refresh_matches_full_rebuild_after_crash(
    spark, awkward_dir, warehouse
):
    job = IncrementalRefresh(warehouse)
    topic = FileTopic.temporary(spark)
    assert job.run(topic, march_date(1)).failures == ["empty"]
    backfill(inputs.read_raw_events(spark, awkward_dir), warehouse)
    job.run(topic, march_date(1))

    inputs.topic(spark, awkward_dir).records().write.mode("append").parquet(topic.path)
    with mock.patch.object(job.transitions, "merge", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            job.run(topic, march_date(9))
    result = IncrementalRefresh(warehouse).run(topic, march_date(9))

    cleaned_df = silver.clean_events(warehouse.read(BRONZE))
    dimension_df = history.build_deal_dimension(silver.to_staging(cleaned_df))
    assert result.gate.passed
    assert_same_rows(
        job.silver.read().drop("_ingested_at"), cleaned_df.drop("_ingested_at")
    )
    assert_same_rows(job.dimension.read(), dimension_df)
    assert_same_rows(
        job.transitions.read(), history.stage_transitions(silver.to_staging(cleaned_df))
    )
    assert_same_rows(
        job.snapshot.read(), history.build_daily_snapshot(dimension_df, march_date(9))
    )
    assert_same_rows(
        warehouse.read(gold(FORECAST)), marts.revenue_forecast(dimension_df)
    )


def test_silver_merge_records_changed_deals_including_nulls_in_one_scan(spark, folder):
    table = IncrementalSilver(folder / "silver")
    changed_deals = AtomicTable(folder / "changed", "deal_id string")
    table.merge(bronze(spark, payload(event_id="e0", deal_id=None), first_offset=500))
    payloads = [payload(event_id=f"e{i}", deal_id="") for i in range(100)]

    io_metrics = measure_io(
        spark, lambda: table.merge(bronze(spark, *payloads, *payloads), changed_deals)
    )
    # The other two scans of the parsed increment look up existing duplicates and write the events.
    assert io_metrics.read_rows // len(payloads) == 3
    assert collect_sorted_rows(changed_deals.read()) == [(None,), ("",)]


@pytest.mark.parametrize("is_sliced", [False, True])
def test_merge_history_updates_both_tables_with_one_scan_of_events(
    spark, folder, request, is_sliced
):
    if is_sliced:
        request.getfixturevalue("tiny_slices")
    unrelated_events = [event(f"deal {i % 10}", i, "=Enquiry") for i in range(2000)]
    created_events = [event(deal_id, 0, "Enquiry") for deal_id in ("a", "", None)]
    quoted_events = [
        event(deal_id, 5, "Enquiry>Quoted")
        for deal_id in ["a", "", "new", *[None] * 12]
    ]
    events_df = materialize(
        staged(
            spark,
            *unrelated_events,
            *created_events,
            *quoted_events,
            event("a", None, "=Quoted"),
        )
    )
    tables = IncrementalDimension(folder / "versions"), IncrementalTransitions(
        folder / "moves"
    )
    initial_df, increment_df = events_df.where(
        "new_stage = 'Enquiry'"
    ), events_df.where("new_stage = 'Quoted'")
    merge_history(*tables, initial_df, initial_df)

    increment_df = materialize(increment_df)
    io_metrics = measure_io(
        spark, lambda: merge_history(*tables, increment_df, events_df)
    )
    assert len(unrelated_events) < io_metrics.read_rows < 2 * len(unrelated_events)
    assert_same_rows(tables[0].read(), history.build_deal_dimension(events_df))
    assert_same_rows(tables[1].read(), history.stage_transitions(events_df))


def test_gold_refresh_is_skipped_only_when_up_to_date(spark, warehouse):
    job = IncrementalRefresh(warehouse)
    topic = FileTopic.temporary(spark)
    backfill(bronze(spark, payload(), payload(), None), warehouse)
    first_run = job.run(topic, march_date(2))
    noop_run = IncrementalRefresh(warehouse).run(topic, march_date(2))
    assert (
        warehouse.last_load(gold(FORECAST)),
        job.snapshot.updates.last_number(),
    ) == (1, 1)
    assert noop_run.failures == first_run.failures != []

    forecast_df = job.read(FORECAST)
    warehouse.replace(gold(FORECAST), forecast_df.limit(0))
    job.run(topic, march_date(2))
    assert_same_rows(job.read(FORECAST), forecast_df)

    with mock.patch(
        "dealtrail.jobs.incremental_refresh.all_marts", side_effect=InterruptedError
    ):
        with pytest.raises(InterruptedError):
            job.run(topic, march_date(3))
    assert max(job.snapshot.day_folders()) == march_date(3)
    job.run(topic, march_date(2))
    assert max(job.snapshot.day_folders()) == march_date(2)
