"""Replay historical events from a stored table through a streaming job."""

import math
from collections.abc import Sequence

from dealtrail.sources.frames import stream_files
from dealtrail.sources.paths import SharedPath
from dealtrail.sources.scratch import ScratchDir
from dealtrail.streaming.live_table import StreamingTable

_FILE_BYTES = 16 << 20


def replay(
    table_path: SharedPath,
    schema: str,
    order_by: Sequence[str],
    job: StreamingTable,
    batches: int = 3,
) -> None:
    """Stream a Parquet table through `job` in approximately `batches` equal-sized micro-batches.

    A table with at least `batches` files is streamed in place. Otherwise, it is first
    range-partitioned by `order_by`, the arrival-order columns, which must uniquely identify each
    row. In that case the job stops after each batch and resumes from its checkpoint for the next,
    as it does in scheduled runs.
    """
    source_df = table_path.spark.read.schema(schema).parquet(table_path.uri)
    batch_bytes = max(1, math.ceil(table_path.size() / batches))
    if len(source_df.inputFiles()) >= batches:
        job.run(stream_files(table_path, schema, maxBytesPerTrigger=str(batch_bytes)))
        return

    with ScratchDir(table_path.spark) as scratch:
        staging_dir = scratch.folder / "waiting"
        input_dir = scratch.folder / "delivered"
        num_partitions = batches * math.ceil(batch_bytes / _FILE_BYTES)
        partitioned_df = source_df.repartitionByRange(num_partitions, *order_by).select(
            *job.reads
        )
        partitioned_df.write.parquet(staging_dir.uri)
        input_dir.make_folder()
        stream = table_path.spark.readStream.schema(partitioned_df.schema).parquet(
            input_dir.uri
        )
        files = sorted(staging_dir.glob("part-*"), key=str)
        files_per_batch = math.ceil(len(files) / batches)
        for start in range(0, len(files), files_per_batch):
            for file in files[start : start + files_per_batch]:
                file.move_to(input_dir / file.name)
            job.run(stream)
