"""Queries that run the operators with production settings on the full tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`benchmark` (item_id, text) and `pages` (page_id, url, html), each as `<name>.parquet`.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, isnull, length, lit, sha2, size

from dealtrail.llm.decontamination import find_contamination
from dealtrail.llm.html_extraction import extract_main_text
from dealtrail.llm.language_model import score_texts
from dealtrail.llm.line_dedup import remove_boilerplate
from dealtrail.llm.mixing import MixConfig, mix_sources
from dealtrail.llm.near_duplicates import find_near_duplicates
from dealtrail.llm.quality_ranking import score_quality
from dealtrail.llm.quality_rules import (
    METRIC_COLUMNS,
    RESULT_COLUMNS,
    apply_quality_rules,
)
from dealtrail.llm.token_counts import UnigramModel, count_tokens
from dealtrail.llm.workspace import materialize_result
from dealtrail.operators.timeline import Timeline, position

VOCABULARY_FILE = "piece_bpe_32k.model"

# Weights are assigned to sources round-robin. The mix targets 150% of the corpus word count, with
# at most two epochs per source.
WEIGHT_CYCLE = (3, 1, 2)
DEFAULT_MIX_CONFIG = MixConfig(volume=1.5, max_epochs=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(n_folds: int, id_column: str = "doc_id") -> Column:
    """Return whether a row is in the one fold held out from training. Null ids are never held out."""
    fold = crc32(col(id_column).cast("string").cast("binary")) % n_folds
    return fold.eqNullSafe(1)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> UnigramModel:
    """Load a public 32,000-piece vocabulary as a unigram model, by default from `TOKENIZER_DIR`."""
    model_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return UnigramModel.load(model_dir / VOCABULARY_FILE).with_zipf_scores()


def build_default_weights(docs: DataFrame) -> DataFrame:
    """Assign `WEIGHT_CYCLE` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize_result(
        docs.select("source", isnull("source").alias("is_null")).distinct()
    )
    numbered = (
        Timeline.of(sources, [], ["is_null", "source"]).measure(turn=position()).rows
    )
    weight = lit(list(WEIGHT_CYCLE))[(col("turn") - 1) % len(WEIGHT_CYCLE)]
    return numbered.select("source", weight.alias("weight"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using the default vocabulary."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), load_default_vocabulary()
    )
    return counts.select("doc_id", "source", "n_tokens")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1, training on two-thirds of the labels."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(3))
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scored.select(
        "doc_id", is_held_out(3).alias("held_out"), "score", "predicted"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and report the lines and words removed per document."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines_removed", "n_words_removed")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 80% of documents."""
    scores = score_texts(
        read_table(spark, data_dir, "documents"), ~is_held_out(5)
    ).scores
    return scores.select(
        "doc_id",
        (~col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and summarize matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "content_path", "by_consensus"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% Jaccard similarity of five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter results, using `source` as the host."""
    results = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return results.select("doc_id", *METRIC_COLUMNS, *RESULT_COLUMNS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the default mix config."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, build_default_weights(docs), DEFAULT_MIX_CONFIG).usage()
