import json
import math
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from dealtrail.jobs.ingest import ingest, summarize_bronze
from dealtrail.jobs.publish import DeliveryError, DeliveryReport, publish
from dealtrail.plans import wire
from dealtrail.sources import inputs
from dealtrail.sources.lease import ConcurrentRunError, exclusive_run
from dealtrail.sources.topics import KAFKA_COLUMNS, FileTopic, KafkaTopic
from dealtrail.tables import BRONZE
from tests.builders import at, records, collect_sorted_rows, table


def outbox(spark, *events: tuple[str | None, float | None, str]):
    rows = [
        {
            "outbox_id": outbox_id,
            "deal_id": deal_id,
            "event_timestamp": at(hours),
            "event_id": event_id,
        }
        for outbox_id, (deal_id, hours, event_id) in enumerate(events)
    ]
    return spark.createDataFrame(table("crm_outbox", rows))


def test_encoding_preserves_all_fields_with_explicit_nulls(spark, awkward_dir):
    outbox_df = inputs.outbox(spark, awkward_dir)
    records_by_id = {
        row["outbox_id"]: row
        for row in wire.encode_events(outbox_df).toArrow().to_pylist()
    }
    for event in outbox_df.toArrow().to_pylist():
        record = records_by_id[event.pop("outbox_id")]
        timestamp = event.pop("event_timestamp")
        amount = event["deal_value_rm"]
        payload = json.loads(record["record_value"])
        timestamp_str = payload.pop("timestamp")

        assert payload == event | {
            "deal_value_rm": amount if math.isfinite(amount or 0) else None
        }
        assert record["record_key"] == (event["deal_id"] and event["deal_id"].encode())
        assert (
            timestamp_str is None
            if timestamp is None
            else timestamp.fromisoformat(timestamp_str) == timestamp
        )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_publish_continues_offsets_and_ingest_loads_only_new_records(
    spark, warehouse, file_format
):
    topic = replace(FileTopic.temporary(spark), file_format=file_format, partitions=2)
    first_batch_df = outbox(
        spark,
        ("a", 5, "third"),
        ("a", 1, "second"),
        ("a", None, "first"),
        (None, 0, "unkeyed"),
    )
    assert publish(first_batch_df, topic) == DeliveryReport(delivered=4, failed=0)
    ingest(topic, warehouse)
    assert publish(outbox(spark, ("a", 0, "late")), topic) == DeliveryReport(
        delivered=1, failed=0
    )
    bronze_df = ingest(topic, warehouse)

    delivery_log_df = wire.build_delivery_log(topic.records()).where("record_key = 'a'")
    send_order = [
        event_id
        for _, event_id in collect_sorted_rows(
            delivery_log_df, "send_position", "event_id"
        )
    ]
    assert send_order == ["first", "second", "third", "late"]
    assert bronze_df.select("_kafka_partition", "_kafka_offset").distinct().count() == 5
    assert warehouse.read_loads(BRONZE, after=1, through=2).count() == 1
    assert bronze_df.where("_ingested_at IS NULL").isEmpty()


def test_publish_raises_on_undelivered_record(spark, folder):
    class NullKeyDroppingTopic(FileTopic):
        def send(self, records, order):
            return super().send(records.where("record_key IS NOT NULL"), order)

    outbox_df = outbox(spark, ("a", 0, "e1"), (None, 0, "e2"))
    with pytest.raises(DeliveryError) as exc_info:
        publish(outbox_df, NullKeyDroppingTopic(spark, folder.uri))
    assert exc_info.value.report == DeliveryReport(delivered=1, failed=1)


def test_publish_aborts_after_two_writes_when_sink_is_unavailable(spark, folder):
    outbox_df = outbox(spark, *(("a", hours, str(hours)) for hours in range(50)))
    with mock.patch.object(
        FileTopic, "write", side_effect=PySparkException("down")
    ) as mock_write:
        with pytest.raises(DeliveryError) as exc_info:
            publish(outbox_df, FileTopic(spark, folder.uri))
    assert (exc_info.value.report, mock_write.call_count) == (DeliveryReport(0, 50), 2)
    assert exc_info.value.undelivered.count() == 50


def test_ingest_applies_source_options_and_summary_previews_five_rows(
    spark, folder, warehouse
):
    records(spark, *"abcdefg").repartition(3).write.mode("append").parquet(folder.uri)
    topic = FileTopic(spark, folder.uri, options={"maxFilesPerTrigger": "1"})
    summary = summarize_bronze(ingest(topic, warehouse))
    assert (summary.stored_rows, len(summary.preview), warehouse.last_load(BRONZE)) == (
        7,
        5,
        3,
    )


def test_ingest_creates_table_for_empty_topic(spark, warehouse):
    ingest(FileTopic.temporary(spark), warehouse)
    assert spark.table(warehouse.sql_name(BRONZE)).select("raw_payload").isEmpty()


def test_ingest_rejects_schema_mismatch_without_side_effects(
    spark, awkward_dir, warehouse
):
    with pytest.raises(ValueError, match="record_offset"):
        ingest(FileTopic(spark, f"{awkward_dir}/crm_outbox.parquet"), warehouse)
    topic = inputs.topic(spark, awkward_dir)
    assert ingest(topic, warehouse).count() == topic.records().count()


def test_ingest_rejects_concurrent_run_on_same_checkpoint(spark, warehouse):
    with exclusive_run(warehouse.root / "_checkpoints" / BRONZE), pytest.raises(
        ConcurrentRunError
    ):
        ingest(FileTopic.temporary(spark), warehouse)


class TestKafkaWithoutABroker:
    """Test what is passed to Spark's Kafka connector, using a dummy broker address and password."""

    options = {
        "kafka.bootstrap.servers": "broker.invalid",
        "kafka.sasl.jaas.config": "hunter2",
    }

    def test_repr_omits_credentials(self, spark):
        assert "hunter2" not in repr(KafkaTopic(spark, "deals", self.options))

    def test_stream_starts_at_earliest_offset(self, spark):
        expected_df = records(spark, "{}")
        mock_reader = mock.create_autospec(DataStreamReader, instance=True)
        mock_reader.options().load.return_value = expected_df.withColumnsRenamed(
            KAFKA_COLUMNS
        )
        with mock.patch.object(DataStreamReader, "format", return_value=mock_reader):
            stream_df = KafkaTopic(spark, "deals", self.options).stream()
        assert (stream_df.columns, collect_sorted_rows(stream_df)) == (
            expected_df.columns,
            collect_sorted_rows(expected_df),
        )
        mock_reader.options.assert_called_with(
            subscribe="deals", startingOffsets="earliest", **self.options
        )

    @pytest.mark.usefixtures("tiny_slices")
    @pytest.mark.parametrize(("events", "writes"), [(3, 1), (8, 4)])
    def test_publish_preserves_per_key_event_order_across_slices(
        self, spark, folder, events, writes
    ):
        original_format = DataFrameWriter.format
        output_paths = []

        def redirect_to_parquet(writer, _):
            output_paths.append((folder / str(len(output_paths))).uri)
            return original_format(writer, "parquet").option("path", output_paths[-1])

        outbox_df = outbox(
            spark, *(("a", hours, str(hours)) for hours in reversed(range(events)))
        )
        with mock.patch.object(DataFrameWriter, "format", redirect_to_parquet):
            assert (
                publish(outbox_df, KafkaTopic(spark, "deals", self.options)).delivered
                == events
            )
        sent_values = [
            row.value
            for path in output_paths
            for row in spark.read.parquet(path).collect()
        ]
        assert [int(json.loads(value)["event_id"]) for value in sent_values] == list(
            range(events)
        )
        assert len(output_paths) == writes

    @pytest.mark.usefixtures("tiny_slices")
    def test_partial_write_failure_reports_delivered_and_failed_counts(
        self, spark, folder
    ):
        original_format = DataFrameWriter.format

        def redirect_to_write_once_path(writer, _):
            return original_format(writer, "parquet").option(
                "path", (folder / "sent").uri
            )

        outbox_df = outbox(spark, *(("a", hours, str(hours)) for hours in range(8)))
        with mock.patch.object(DataFrameWriter, "format", redirect_to_write_once_path):
            with pytest.raises(DeliveryError) as exc_info:
                publish(outbox_df, KafkaTopic(spark, "deals", self.options))
        sent_count = spark.read.parquet((folder / "sent").uri).count()
        assert 0 < sent_count < 8 and exc_info.value.report == DeliveryReport(
            sent_count, 8 - sent_count
        )
        assert collect_sorted_rows(exc_info.value.undelivered, "outbox_id") == [
            (n,) for n in range(sent_count, 8)
        ]
