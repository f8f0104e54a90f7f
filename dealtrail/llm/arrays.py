"""Executor-side helpers for hashing words and n-grams and packing them for a shuffle.

A corpus has as many n-grams as words, and per-row overhead would far exceed each 8-byte hash. Each
task therefore packs all its values for one shard of the hash space into a single binary value.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class TokenizedTexts(NamedTuple):
    """The concatenated tokens of a batch of texts, as indices into a vocabulary of 64-bit hashes."""

    vocabulary: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray


def hash_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A-Z, split on ASCII whitespace and hash the words. Texts must be non-null."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten().cast(pa.large_binary())
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    return TokenizedTexts(
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        ),
        encoded.indices.to_numpy(),
        np.bincount(text_indices, minlength=len(texts)),
    )


def extend_hash(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Compute n-gram hashes by combining each prefix hash with the hash of the last word."""
    mixed = prefix_hashes * _HASH_MULTIPLIERS[0] + word_hashes
    for multiplier in _HASH_MULTIPLIERS[1:]:
        mixed ^= mixed >> np.uint64(29)
        mixed *= multiplier
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_batch(
    batch: pa.RecordBatch, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into similarly sized slices that exceed `target_bytes` by at most one row."""
    offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy() + 1)
    slice_bytes = math.ceil(offsets[-1] / max(1, math.ceil(offsets[-1] / target_bytes)))
    for start, end in pairwise(
        run_length_encode(offsets[:-1] // max(1, slice_bytes))[1]
    ):
        yield batch.slice(start, end - start)


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value of each run of equal values, and the offsets delimiting the runs."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return values[starts], np.append(starts, len(values))


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition the hash space into equal shards, so sorting by hash also sorts by shard."""
    shift = np.uint64(32)
    return ((hashes >> shift) * np.uint64(num_shards) >> shift).astype(np.int64)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of `values` between consecutive offsets into one binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Invert `pack_binary`, returning the original values and offsets."""
    values = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
    return (
        values,
        lengths_to_offsets(pc.binary_length(column).to_numpy()) // values.itemsize,
    )


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like `pack_binary`, but varint-encoded for mostly small integers.

    Each byte holds seven bits. The high bit is set on all but the last byte of a value.
    """
    values = values.astype(np.int64)
    widths = np.ones(len(values), np.int8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(widths)
    packed = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        packed[positions] = values & 0x7F | has_more * 0x80
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return pack_binary(packed, byte_offsets[offsets])


def decode_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    packed, _ = unpack_binary(column, np.uint8)
    positions = np.flatnonzero(packed < 0x80)
    values = packed[positions].astype(np.int64)
    pending = np.arange(len(values))
    while len(pending):
        has_more = packed[positions - 1] >= 0x80
        pending = pending[has_more]
        positions = positions[has_more] - 1
        values[pending] = values[pending] << 7 | packed[positions] & 0x7F
    return values
