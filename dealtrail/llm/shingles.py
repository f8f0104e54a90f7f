"""Per-task helpers for near-duplicate detection: shingling, MinHash and Jaccard comparison."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from dealtrail.llm import arrays

# Parallel arrays of shingle hashes and the text containing each, or `NO_OWNER` if several do.
ShingleOwners = tuple[np.ndarray, np.ndarray]
NO_OWNER = -1

_TEXT_BYTES_PER_BATCH = 2 << 20
_SHINGLES_PER_BATCH = 256
_SIGNATURE_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Near duplicates have a Jaccard similarity of at least `min_percent`.

    With the default bands, the probability that a pair shares no band is 1 in 190,000 at exactly
    75% similarity, and 1 in 20 million at 80%.
    """

    min_percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_hashes: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (self.shingle_words, self.bands, self.band_hashes)
        if not 0 < self.min_percent <= 100 or min(sizes) < 1:
            raise ValueError(f"Not a usable similarity: {self}")

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    @property
    def min_agreement(self) -> float:
        """The minimum number of matching signature positions required for an exact comparison."""
        threshold = self.min_percent / 100
        std_error = math.sqrt(self.hashes * threshold * (1 - threshold))
        return self.hashes * threshold - _SIGNATURE_STANDARD_ERRORS * std_error


class TileMember(NamedTuple):
    """A text in a comparison tile, where every probe is compared with every non-probe."""

    is_probe: bool
    component: int
    signature: bytes
    shingles: bytes


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A non-empty text with fewer than `shingle_size` words produces a single shingle.
    """
    for batch in arrays.split_batch(
        pa.record_batch({"text": texts}), "text", _TEXT_BYTES_PER_BATCH
    ):
        vocabulary, tokens, lengths = arrays.hash_words(batch["text"])
        # Zero-pad each text so that a short one still forms a full shingle.
        pad_indices = np.repeat(np.cumsum(lengths), shingle_size - 1)
        word_hashes = np.insert(vocabulary[tokens], pad_indices, 0)
        hashes = word_hashes
        for offset in range(1, shingle_size):
            hashes = arrays.extend_hash(hashes[:-1], word_hashes[offset:])
        for start, length in zip(
            arrays.lengths_to_offsets(lengths + shingle_size - 1), lengths, strict=False
        ):
            n_shingles = max(length - shingle_size + 1, min(length, 1))
            yield arrays.run_length_encode(np.sort(hashes[start : start + n_shingles]))[
                0
            ]


def find_exclusive_owners(hashes: np.ndarray, owners: np.ndarray) -> ShingleOwners:
    """Return the sorted distinct hashes and their owners, with `NO_OWNER` for repeated hashes."""
    order = np.argsort(hashes)
    distinct, offsets = arrays.run_length_encode(hashes[order])
    return distinct, np.where(
        np.diff(offsets) == 1, owners[order[offsets[:-1]]], NO_OWNER
    )


def find_exclusive_owners_chunked(
    chunks: Iterable[ShingleOwners], max_pending: int
) -> ShingleOwners:
    """Apply `find_exclusive_owners` across one or more chunks.

    The buffer is compacted periodically so that repeated hashes cannot exhaust memory.
    """
    buffer, n_pending = [], 0
    for chunk in chunks:
        if n_pending > max_pending:
            buffer = [
                find_exclusive_owners(*map(np.concatenate, zip(*buffer, strict=True)))
            ]
            n_pending = 0
        buffer.append(chunk)
        n_pending += len(chunk[0])
    return find_exclusive_owners(*map(np.concatenate, zip(*buffer, strict=True)))


class MinHasher:
    """Computes MinHash signatures with multiply-add-shift hashing, universal on 32-bit keys."""

    def __init__(self, config: SimilarityConfig):
        coefficients = [
            xxhash.xxh3_64_intdigest(str(i).encode(), config.seed)
            for i in range(2 * config.hashes)
        ]
        self._factors, self._addends = np.array(coefficients, np.uint64).reshape(
            2, -1, 1
        )

    def signature(self, shingles: np.ndarray) -> bytes:
        keys = shingles >> np.uint64(32)
        min_hashes = np.full(len(self._factors), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(keys), _SHINGLES_PER_BATCH):
            hashed = self._factors * keys[start : start + _SHINGLES_PER_BATCH]
            hashed += self._addends
            np.minimum(min_hashes, hashed.min(axis=1), out=min_hashes)
        return (min_hashes >> np.uint64(32)).astype(np.uint32).tobytes()


def find_spanning_edges(
    tile: Sequence[TileMember], config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over components linked by near-duplicate texts.

    Candidate pairs are filtered by signature agreement, then verified by exact Jaccard similarity.
    """
    signatures = np.frombuffer(b"".join(member.signature for member in tile), np.uint32)
    signatures = signatures.reshape(len(tile), -1)
    components = np.array([member.component for member in tile])
    is_probe = np.array([member.is_probe for member in tile])
    shingle_index = None
    for probe in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(~is_probe & (components != components[probe]))
        agreement = np.count_nonzero(
            signatures[candidates] == signatures[probe], axis=1
        )
        candidates = candidates[agreement >= config.min_agreement]
        if not len(candidates):
            continue
        shingle_index = shingle_index or _ShingleSetIndex(
            [member.shingles for member in tile]
        )
        intersection = shingle_index.intersections(probe, candidates)
        union = (
            shingle_index.sizes[probe] + shingle_index.sizes[candidates] - intersection
        )
        linked = np.unique(
            components[candidates[100 * intersection >= config.min_percent * union]]
        )
        yield from (
            (int(components[probe]), component) for component in linked.tolist()
        )
        components[np.isin(components, linked)] = components[probe]


class _ShingleSetIndex:
    """Shingle sets encoded as dense ids, so that intersections reduce to array lookups."""

    def __init__(self, packed_sets: Sequence[bytes]):
        hashes, offsets = arrays.unpack_binary(
            pa.array(packed_sets, pa.large_binary()), np.uint64
        )
        distinct, dense_ids = np.unique(hashes, return_inverse=True)
        self.sizes = np.diff(offsets)
        self._sets = [dense_ids[start:end] for start, end in pairwise(offsets)]
        self._marked = np.zeros(len(distinct), bool)

    def intersections(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        self._marked[self._sets[probe]] = True
        is_shared = self._marked[
            np.concatenate([self._sets[candidate] for candidate in candidates])
        ]
        self._marked[self._sets[probe]] = False
        return np.add.reduceat(
            is_shared,
            arrays.lengths_to_offsets(self.sizes[candidates])[:-1],
            dtype=np.int64,
        )
