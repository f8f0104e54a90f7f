"""Rule-based filtering of documents that are too short, too repetitive or mostly boilerplate."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    count_distinct,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from dealtrail.llm.lines import (
    line_digests,
    lines,
    aggregate_line_removals,
    remove_lines,
)
from dealtrail.llm.rows import row_key, join_results
from dealtrail.llm.text import bind_once, null_to_empty, words
from dealtrail.llm.workspace import Workspace, materialize_result
from dealtrail.operators.skew import salted_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_COLUMNS = (
    "base_failed",
    "kept",
    "depleted",
    "n_lines_removed",
    "n_words_removed",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting documents and detecting per-host boilerplate lines.

    A line is boilerplate if it occurs in more than `line_percent` percent of a host's documents.
    That limit is clamped to at least `line_floor` documents for small hosts, and to at most
    `line_ceiling` for very large ones.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_percent_left: int = 20
    line_percent: float = 0.5
    line_floor: int = 4
    line_ceiling: int = 1_000


def apply_quality_rules(
    docs: DataFrame,
    host_column: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove per-host boilerplate lines from `text`, and add `METRIC_COLUMNS` and `RESULT_COLUMNS`.

    Metrics are computed on the original text. They count words, code points in words, symbols,
    non-blank lines that duplicate an earlier line, and words in repeated five-word windows. A
    document is `base_failed` if it has too few words or too many repeated ones, `depleted` if line
    removal leaves too few words, and `kept` if it is neither.

    Lines are counted per host and once per distinct text, ignoring case and whitespace. Exact
    copies and duplicate rows therefore do not inflate the counts; dropping them is left to
    deduplication. A count equal to its limit passes. Null hosts are grouped as one host. Null and
    empty texts have no words and fail. All rows and other columns are preserved, except that
    existing columns with the same names as the added ones are overwritten.
    """
    key = row_key(host_column)
    with Workspace(docs.sparkSession) as workspace:
        profiles = workspace.materialize(_profile_documents(docs, key, host_column))
        occurrences = profiles.select("row", "host", inline("lines"))
        boilerplate = workspace.materialize(
            _find_host_boilerplate_lines(profiles, occurrences, limits, workspace)
        )
        removals = workspace.materialize(
            aggregate_line_removals(
                salted_join(occurrences, boilerplate, ["host", "hash"], "left_semi")
            )
        )
        metrics = profiles.select("row", *METRIC_COLUMNS).dropDuplicates(["row"])
        results = materialize_result(
            _apply_thresholds(metrics.join(removals, "row", "left"), limits)
        )
    return join_results(
        docs,
        key,
        results,
        lambda result: {
            "text": remove_lines(col("text"), result["numbers"]),
            **{name: result[name] for name in (*METRIC_COLUMNS, *RESULT_COLUMNS)},
        },
    )


def _profile_documents(docs: DataFrame, key: Column, host_column: str) -> DataFrame:
    """Compute each document's metrics and line digests in one pass, tokenizing each line once."""
    tokenized = (
        docs.select(key.alias("row"), xxhash64(host_column).alias("host"), "text")
        .withColumn("lines", lines("text"))
        .withColumn("words_by_line", transform("lines", words))
        .withColumn("words", flatten("words_by_line"))
        .withColumn("digests", line_digests(col("words_by_line")))
    )
    non_blank_lines = bind_once(
        col("lines"),
        lambda all_lines: transform("digests", lambda line: all_lines[line["number"]]),
    )
    metrics = (
        size("words"),
        length(concat_ws("", "words")),
        regexp_count(null_to_empty("text"), lit(SYMBOL_PATTERN)),
        size("digests") - size(array_distinct(non_blank_lines)),
        bind_once(
            transform("words", lambda word: xxhash64(word)), _count_repeated_words
        ),
    )
    return tokenized.select(
        "row",
        "host",
        col("digests").alias("lines"),
        *(
            value.cast("long").alias(name)
            for name, value in zip(METRIC_COLUMNS, metrics, strict=True)
        ),
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by a repeated window. Most texts have none and skip the sort."""
    windows = transform(
        sequence(lit(0), size(hashes) - REPEAT_WINDOW),
        lambda start: xxhash64(
            *(hashes[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )

    def count_words_in_repeats(window_hashes: Column) -> Column:
        has_repeats = size(array_distinct(window_hashes)) < size(window_hashes)
        indexed_windows = transform(
            window_hashes,
            lambda window, start: struct(window.alias("window"), start.alias("start")),
        )
        starts = bind_once(sort_array(indexed_windows), _find_duplicate_window_starts)
        return when(
            has_repeats, bind_once(sort_array(starts), _count_covered_words)
        ).otherwise(0)

    return when(
        size(hashes) > REPEAT_WINDOW, bind_once(windows, count_words_in_repeats)
    ).otherwise(0)


def _find_duplicate_window_starts(ordered: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        return entry["window"].isin(
            *(get(ordered, index + offset)["window"] for offset in (-1, 1))
        )

    return F.filter(ordered, is_duplicate)["start"]


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(new_word_counts, lit(0), lambda total, count: total + count)


def _find_host_boilerplate_lines(
    profiles: DataFrame,
    occurrences: DataFrame,
    limits: QualityThresholds,
    workspace: Workspace,
) -> DataFrame:
    """Return the (`host`, `hash`) of each line that exceeds its host's frequency limit.

    Distinct counts also shuffle by text digest, so neither a host nor a line becomes a hot key.
    """
    distinct_text_count = count_distinct("row.digest")
    host_counts = workspace.materialize(
        profiles.groupBy("host").agg(distinct_text_count.alias("host_texts"))
    )
    repeated_lines = workspace.materialize(
        occurrences.groupBy("host", "hash")
        .agg(distinct_text_count.alias("texts"))
        .where(col("texts") > limits.line_floor)
    )
    limit = least(
        col("host_texts") * limits.line_percent / 100, lit(limits.line_ceiling)
    )
    with_host_counts = salted_join(repeated_lines, host_counts, ["host"], "inner")
    return with_host_counts.where(col("texts") > limit).select("host", "hash")


def _apply_thresholds(metrics: DataFrame, limits: QualityThresholds) -> DataFrame:
    n_words = col("n_words")
    n_remaining = n_words - col("n_words_removed")
    too_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    too_few_remaining = (n_remaining < limits.min_words) | (
        100 * n_remaining < limits.min_percent_left * n_words
    )
    return (
        metrics.fillna(0, ["n_lines_removed", "n_words_removed"])
        .withColumn("base_failed", (n_words < limits.min_words) | too_repetitive)
        .withColumn("depleted", (n_remaining < n_words) & too_few_remaining)
        .withColumn("kept", ~col("base_failed") & ~col("depleted"))
    )
