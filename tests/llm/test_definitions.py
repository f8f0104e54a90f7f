"""Test the exact queries against their reference SQL, and all queries on empty tables."""

import random

import pytest

from dealtrail.llm import definitions, queries
from dealtrail.sources.frames import create_literal_df, create_empty_df
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import DOCUMENT_SCHEMA, documents

SQL_BY_QUERY = {
    queries.line_dedup: definitions.LINE_DEDUP_SQL,
    queries.quality_rules: definitions.QUALITY_RULES_SQL,
    queries.benchmark_contamination: definitions.BENCHMARK_CONTAMINATION_SQL,
    queries.near_duplicates: definitions.NEAR_DUPLICATES_SQL,
}
APPROXIMATE_QUERIES = (
    queries.token_counts,
    queries.quality_scores,
    queries.language_model_scores,
    queries.main_text,
    queries.source_mix,
)
SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


@pytest.fixture(scope="module")
def babble_dir(spark, tmp_path_factory) -> str:
    """Write random texts with a tiny vocabulary, so that lines, n-grams and shingles repeat."""
    rng = random.Random(3)
    data_dir = tmp_path_factory.mktemp("babble")

    def generate_text(word_limit: int) -> str | None:
        words = rng.choices(
            ["a", "A", "b", "é", "b,", "#"], k=rng.randrange(word_limit)
        )
        separators = rng.choices(
            [" ", "\n", "\t ", "\r\n", "\n\n"], [9, 2, 1, 1, 1], k=len(words)
        )
        return (
            "".join(map(str.__add__, words, separators))
            if rng.random() < 0.95
            else None
        )

    rows = [
        (n, generate_text(40), rng.choice([None, *"aaaabcdefghijkl"]))
        for n in range(400)
    ]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    items = [(index * 7, generate_text(16)) for index in range(20)]
    create_literal_df(spark, items, SCHEMAS["benchmark"]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def nothing_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("nothing")
    for table, schema in SCHEMAS.items():
        create_empty_df(spark, schema).write.parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_on_sample_data(spark, sample_data, query):
    data_dir = str(sample_data / "sf0.01")
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_on_random_text(spark, babble_dir, query):
    assert_same_rows(query(spark, babble_dir), run_sql(SQL_BY_QUERY[query], babble_dir))


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *APPROXIMATE_QUERIES])
def test_query_returns_no_rows_on_empty_tables(spark, nothing_dir, query):
    assert query(spark, nothing_dir).collect() == []
