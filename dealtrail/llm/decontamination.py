"""Detect benchmark contamination in a corpus with one Aho-Corasick scan per document.

An automaton of all ten-word windows would store each benchmark word ten times. Instead, it stores
seeds: 4-grams spaced so that every window contains one. The windows around each seed match are
then verified word for word, so there are no false negatives or false positives.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    concat_ws,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from dealtrail.llm.rows import row_key, temp_column_name, expand_struct, join_results
from dealtrail.llm.text import ascii_lower, null_to_empty
from dealtrail.llm.workspace import Workspace, materialize_result
from dealtrail.operators.joins import union_by_name

# Words consist of digits, ASCII letters and non-ASCII characters. Anything else is a delimiter.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Limit on the benchmark text collected to the driver and sent to the tasks per scan. A task uses
# about 80 bytes of memory per byte of text.
MAX_AUTOMATON_BYTES = 4 << 20

_SEED_FRACTION = 0.4
_WINDOWS_PER_PASSAGE = 256

_NORMALISATION_TABLE = b"".join(
    bytes([byte]).lower() if re.match(WORD_PATTERN, chr(byte)) else b" "
    for byte in range(256)
)
_SPAN_TYPE = pa.struct(
    dict.fromkeys(("first_word", "end_word", "start", "end"), pa.int64())
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "contaminated": pa.bool_(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)

Span = tuple[int, int, int, int]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Flag the words in each `text` that match a window of a benchmark item.

    `benchmark` has an `item_id` and text `fields`, such as question and answer. A window is any
    `window_words` consecutive words of a field, or the whole field if it is shorter and has at
    least one word. Matching ignores ASCII case, punctuation and whitespace.

    Adds `n_words`, `n_hit` (the number of flagged words), `contaminated`, `item_ids` (as sorted
    strings) and `spans`. A span is a contiguous range of flagged words, given as zero-based offsets:
    [`first_word`, `end_word`) in words, and [`start`, `end`) in code points of the original text.

    Null and empty texts have no words. An item with a null id flags words but is not listed, and
    duplicate items count once. All rows and columns are preserved, except that existing columns
    with the added names are replaced. A benchmark of up to `max_automaton_bytes` needs one scan and
    no shuffle. A larger one is partitioned across several automata and scans, with the same result.
    """
    if window_words < 1:
        raise ValueError(f"window_words must be positive, not {window_words}")
    with Workspace(docs.sparkSession) as workspace:
        passages = workspace.materialize(
            _build_passages(benchmark, fields, window_words)
        )
        total_bytes = passages.agg(
            F.sum(octet_length(concat_ws(" ", "text", "item_id")))
        ).first()[0]
        num_scans = math.ceil((total_bytes or 1) / max_automaton_bytes)
        if num_scans == 1:
            return expand_struct(docs, _scan_for_passages(passages, window_words))

        bucket = pmod(xxhash64("text", "item_id"), lit(num_scans))
        partial_results = []
        for scan_index in range(num_scans):
            scan_result = _scan_for_passages(
                passages.where(bucket == scan_index), window_words
            ).alias("findings")
            scanned = docs.select(
                row_key().alias("row"), explode(array(scan_result)).alias("found")
            )
            # The first scan also keeps uncontaminated documents, to provide their word counts.
            partial_results.append(
                workspace.materialize(
                    scanned.where("found.contaminated") if scan_index else scanned
                )
            )
        merged_results = materialize_result(
            union_by_name(partial_results)
            .groupBy("row")
            .agg(_merge_scan_results(collect_set("found")).alias("found"))
        )
    result_col = temp_column_name()
    joined = join_results(
        docs, row_key(), merged_results, lambda result: {result_col: result["found"]}
    )
    return expand_struct(joined, col(result_col)).drop(result_col)


def _build_passages(
    benchmark: DataFrame, fields: Sequence[str], window_words: int
) -> DataFrame:
    """Normalise fields into `text` passages, chunking long ones with overlap so no window is lost."""
    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("field")
    )
    item_words = regexp_extract_all(
        ascii_lower(make_valid_utf8("field")), lit(WORD_PATTERN), 0
    )
    last_start = greatest(size("words") - window_words + 1, lit(1))
    starts = sequence(lit(1), last_start, lit(_WINDOWS_PER_PASSAGE))
    passage = F.slice("words", "start", _WINDOWS_PER_PASSAGE + window_words - 1)
    return (
        texts.select("item_id", item_words.alias("words"))
        .where(size("words") > 0)
        .withColumn("start", explode(starts))
        .select("item_id", concat_ws(" ", passage).alias("text"))
        .distinct()
    )


def _scan_for_passages(passages: DataFrame, window_words: int) -> Column:
    """Build a column that scans `text` for `passages`, which must be small enough to collect."""
    items = [(item_id, text.encode()) for item_id, text in passages.collect()]

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _ContaminationScanner(items, window_words)
        for texts in batches:
            yield pa.array(
                [scanner.scan(text.as_py()) for text in texts], _SCAN_RESULT_TYPE
            )

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    return scan.asNondeterministic()(
        make_valid_utf8(null_to_empty("text")).cast("binary")
    )


class _ContaminationScanner:
    """Matches texts using a seed automaton and a window-to-items index. A short passage is its own seed."""

    def __init__(self, passages: Iterable[tuple[str | None, bytes]], window_words: int):
        self._window = window_words
        self._seed = math.ceil(_SEED_FRACTION * window_words)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._items: dict[bytes, list[str | None]] = {}
        for item_id, text in passages:
            self._add(item_id, text.split())
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple:
        words = text.translate(_NORMALISATION_TABLE).split()
        hits = {
            (start, end): window
            for start, end in self._seeded_places(words)
            if (window := b" ".join(words[start:end])) in self._items
        }
        word_offsets = (
            [word.span() for word in re.finditer(WORD_PATTERN, text.decode())]
            if hits
            else []
        )
        spans = [
            (start, end, word_offsets[start][0], word_offsets[end - 1][1])
            for start, end in hits
        ]
        return _build_scan_result(
            len(words), spans, map(self._items.get, set(hits.values()))
        )

    def _add(self, item_id: str | None, words: list[bytes]) -> None:
        window_size = min(self._window, len(words))
        seed_size = self._seed if window_size == self._window else window_size
        for start in range(len(words) - window_size + 1):
            self._items.setdefault(
                b" ".join(words[start : start + window_size]), []
            ).append(item_id)
        for end in range(window_size, len(words) + 1, window_size - seed_size + 1):
            self._automaton.add_word(
                _join_padded_words(words[end - seed_size : end]), seed_size
            )

    def _seeded_places(self, words: list[bytes]) -> set[tuple[int, int]]:
        """Return the (start, end) word range of each seed match and of each window containing one."""
        matches = (
            list(self._automaton.iter(_join_padded_words(words))) if self._items else []
        )
        if not matches:
            return set()
        delimiter_offsets = np.cumsum([len(word) + 1 for word in words])
        ends = np.searchsorted(delimiter_offsets, [offset for offset, _ in matches]) + 1
        candidates = set()
        last_start = len(words) - self._window
        for end, (_, seed_size) in zip(ends.tolist(), matches, strict=True):
            starts = range(
                max(end - self._window, 0), min(end - seed_size, last_start) + 1
            )
            candidates.add((end - seed_size, end))
            candidates.update((start, start + self._window) for start in starts)
        return candidates


def _join_padded_words(words: list[bytes]) -> str:
    """Join words as one character per byte, padded with spaces so that only whole words match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_scan_result(
    n_words: int, spans: Iterable[Span], item_id_lists: Iterable[list]
) -> tuple:
    """Build a `_SCAN_RESULT_TYPE` value, merging overlapping and adjacent spans."""
    merged = []
    for first_word, end_word, start, end in sorted(spans):
        if merged and first_word <= merged[-1][1]:
            first_word, prev_end_word, start, prev_end = merged.pop()
            end_word, end = max(end_word, prev_end_word), max(end, prev_end)
        merged.append((first_word, end_word, start, end))
    n_hit = sum(end_word - first_word for first_word, end_word, _, _ in merged)
    return (
        n_words,
        n_hit,
        n_hit > 0,
        sorted(set().union(*item_id_lists) - {None}),
        merged,
    )


def _merge_scan_results(scan_results: Column) -> Column:
    """Merge each document's array of per-automaton scan results into a single result."""

    def merge_document(results: list[dict]) -> tuple:
        spans = [tuple(span.values()) for result in results for span in result["spans"]]
        return _build_scan_result(
            results[0]["n_words"], spans, [result["item_ids"] for result in results]
        )

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def merge_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [merge_document(results) for results in documents.to_pylist()],
            _SCAN_RESULT_TYPE,
        )

    return merge_batch(scan_results)
