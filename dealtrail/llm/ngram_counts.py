"""Compute corpus-wide counts for each text block's n-grams without a global n-gram table.

Each block sends its distinct n-grams and their local counts to hash-partitioned shards, which sum
the counts and return the totals. All n-grams sent from one block to one shard are packed into a
single row.

With millions of blocks and shards, each row would hold only one n-gram, and the shard of a common
word would receive a request from every block. At that scale, requests are pre-aggregated by relays.
A relay merges the requests of a bounded number of blocks, queries finer-grained shards as if it
were a single block, and routes the responses back.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from dealtrail.llm import arrays
from dealtrail.llm.workspace import Workspace

# The dataset split that a block belongs to. COUNTED and TUNING make up the training set.
ROLES = COUNTED, TUNING, UNSEEN = range(3)

# Maximum shards queried per block. About 200 GB of text needs no relays; 6 PB needs one level.
MAX_FAN_OUT = 1 << 15

_ROUTING_SCHEMA = "block long, role int, shard long"
REQUEST_SCHEMA = f"{_ROUTING_SCHEMA}, hashes binary, counts binary"
_RESPONSE_SCHEMA = (
    f"{_ROUTING_SCHEMA}, n_types long, totals binary, counted_totals binary"
)


class ShardRouting(NamedTuple):
    """Routing where blocks query `fan_out` shards and each relay level splits them by `fan_out`."""

    fan_out: int
    relay_levels: int

    @classmethod
    def to(cls, min_shards: int, max_fan_out: int = MAX_FAN_OUT) -> ShardRouting:
        """Return the routing with the fewest relay levels that reaches at least `min_shards`."""
        if max_fan_out < 2:
            raise ValueError(f"max_fan_out must be at least 2, not {max_fan_out}")
        hops = 1
        while max_fan_out**hops < min_shards:
            hops += 1
        return cls(min(math.ceil(min_shards ** (1 / hops)), max_fan_out), hops - 1)


def build_count_requests(
    block: pa.Scalar,
    role: pa.Scalar,
    hashes: np.ndarray,
    counts: np.ndarray,
    n_shards: int,
) -> pa.RecordBatch:
    """Build one request per shard holding the block's n-grams. `hashes` must be sorted ascending."""
    shard_ids, offsets = arrays.run_length_encode(
        arrays.assign_shards(hashes, n_shards)
    )
    return pa.record_batch(
        {
            "block": pa.repeat(block, len(shard_ids)),
            "role": pa.repeat(role, len(shard_ids)),
            "shard": shard_ids,
            "hashes": arrays.pack_binary(hashes, offsets),
            "counts": arrays.encode_varints(counts, offsets),
        }
    )


def resolve_count_requests(
    requests: DataFrame, routing: ShardRouting, work: Workspace, level: int = 0
) -> DataFrame:
    """Return the training set counts (`totals`) of each request's n-grams.

    Tuning blocks also get `counted_totals`, which exclude all tuning text. Summing `n_types` over
    all responses gives the number of distinct n-grams in the training set.
    """
    if level == routing.relay_levels:
        return requests.groupBy("shard").applyInArrow(
            _sum_request_counts, _RESPONSE_SCHEMA
        )
    n_relays = routing.fan_out ** (routing.relay_levels - level)
    n_shards = routing.fan_out ** (level + 2)
    relay_id = pmod(xxhash64("block"), lit(n_relays)) * len(ROLES) + col("role")
    grouped_requests = work.materialize(requests.withColumn("relay", relay_id)).groupBy(
        "relay", "shard"
    )
    merged_requests = grouped_requests.applyInArrow(
        lambda group: _forward_requests(group, n_shards), REQUEST_SCHEMA
    )
    answers = work.materialize(
        resolve_count_requests(merged_requests, routing, work, level + 1)
    )
    keyed_answers = answers.withColumn(
        "asked_shard", expr(f"shard DIV {routing.fan_out}")
    )
    cogrouped = grouped_requests.cogroup(keyed_answers.groupBy("block", "asked_shard"))
    return cogrouped.applyInArrow(_relay_responses, _RESPONSE_SCHEMA)


def _sum_request_counts(requests: pa.Table) -> pa.Table:
    hashes, offsets = arrays.unpack_binary(requests["hashes"], np.uint64)
    counts = arrays.decode_varints(requests["counts"])
    roles = np.repeat(requests["role"].to_numpy(), np.diff(offsets))
    ngram_indices = pa.array(hashes).dictionary_encode().indices.to_numpy()
    totals = np.bincount(ngram_indices, counts * (roles != UNSEEN))
    counted_totals = np.bincount(ngram_indices, counts * (roles == COUNTED))
    return _build_responses(
        requests,
        offsets,
        ngram_indices,
        totals,
        counted_totals,
        np.count_nonzero(totals),
    )


def _forward_requests(requests: pa.Table, n_shards: int) -> pa.Table:
    hashes, ngram_indices = np.unique(
        arrays.unpack_binary(requests["hashes"], np.uint64)[0], return_inverse=True
    )
    counts = np.bincount(ngram_indices, arrays.decode_varints(requests["counts"]))
    return pa.table(
        build_count_requests(
            requests["relay"][0], requests["role"][0], hashes, counts, n_shards
        )
    )


def _relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    hashes, offsets = arrays.unpack_binary(requests["hashes"], np.uint64)
    _, ngram_indices = np.unique(hashes, return_inverse=True)
    sorted_answers = answers.sort_by("shard")
    totals, counted_totals = (
        arrays.decode_varints(sorted_answers[name])
        for name in ("totals", "counted_totals")
    )
    return _build_responses(
        requests,
        offsets,
        ngram_indices,
        totals,
        counted_totals,
        pc.sum(answers["n_types"]).as_py(),
    )


def _build_responses(
    requests: pa.Table,
    offsets: np.ndarray,
    ngram_indices: np.ndarray,
    totals: np.ndarray,
    counted_totals: np.ndarray,
    n_types: int,
) -> pa.Table:
    """Build one response per request. `ngram_indices` indexes into `totals` and `counted_totals`."""
    blocks = requests["block"].to_numpy()
    request_sizes = np.diff(offsets)
    is_tuning = requests["role"].to_numpy() == TUNING
    totals_for_tuning = counted_totals[
        ngram_indices[np.repeat(is_tuning, request_sizes)]
    ]
    return pa.table(
        {
            **{name: requests[name] for name in ("block", "role", "shard")},
            # Report on the smallest block id to stay deterministic when a task retry reorders rows.
            "n_types": np.where(blocks == blocks.min(), n_types, 0),
            "totals": arrays.encode_varints(totals[ngram_indices], offsets),
            "counted_totals": arrays.encode_varints(
                totals_for_tuning, arrays.lengths_to_offsets(request_sizes * is_tuning)
            ),
        }
    )
