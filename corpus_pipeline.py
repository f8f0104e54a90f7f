"""Build a training mix from raw documents using five stages of `dealtrail.llm`.

Each stage consumes the previous stage's output. The first four preserve the input document
columns. Empty input produces empty output, and the first stage drops null and empty texts.

    spark-submit corpus_pipeline.py DATA_DIR NEW_OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from dealtrail.llm.decontamination import find_contamination
from dealtrail.llm.line_dedup import remove_boilerplate
from dealtrail.llm.mixing import mix_sources, write_shards
from dealtrail.llm.near_duplicates import drop_near_duplicates
from dealtrail.llm.quality_rules import apply_quality_rules
from dealtrail.llm.queries import DEFAULT_MIX_CONFIG, build_default_weights, read_table
from dealtrail.llm.text import WORD_PATTERN
from dealtrail.llm.workspace import materialize_result
from dealtrail.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that fail the quality rules."""
    return _restore_document_schema(
        apply_quality_rules(_select_input_columns(docs)).where("kept"), docs
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many sources and drop documents left with no words.

    The first document containing a shared line keeps it. Otherwise a widely mirrored article
    would be removed entirely before near-deduplication could retain one copy.
    """
    cleaned_df = remove_boilerplate(_select_input_columns(docs), keep_first=True)
    is_emptied = (col("n_lines_removed") > 0) & ~col("text").rlike(WORD_PATTERN)
    return _restore_document_schema(cleaned_df.where(~is_emptied), docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    flagged_df = find_contamination(
        _select_input_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_document_schema(flagged_df.where(~col("contaminated")), docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the mix as shards of fixed-length blocks, each with its text and document IDs."""
    return mix_sources(docs, build_default_weights(docs), DEFAULT_MIX_CONFIG).blocks()


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the result of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(stage(spark, docs, sf_dir))
    return docs


def _select_input_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, nesting the rest in a struct to avoid column name collisions."""
    return docs.select(
        "doc_id", "text", "source", struct("*").dropFields("text").alias("others")
    )


def _restore_document_schema(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of `docs`, using the updated text and recomputing `n_chars`."""
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return df.select(
        *(
            updated_columns.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="new folder for the shards")
    options = parser.parse_args()
    write_shards(run(build_session("corpus-pipeline"), options.data), options.target)
