"""Run the pipeline on a synthetic corpus with targeted test cases for each stage."""

import random

import pytest

import corpus_pipeline
from dealtrail.llm.workspace import materialize_result
from dealtrail.sources.frames import create_literal_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    prose,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COOKIE_NOTICE = "This site uses cookies"
CLEAN_DOC_IDS = set(range(20))
SHORT = 100
REPETITIVE = 101
NEAR_COPY = 102
LEAKY = 103
LONG = 9004
MIRROR_DOC_IDS = set(range(200, 212))


def article(seed: int, length: int = 80) -> str:
    return " ".join(prose(random.Random(seed), length))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_df = create_literal_df(
        spark, [(1, article(500, 15))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    create_literal_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, data_dir) -> dict:
    rows = [
        *(
            (n, f"{article(n)}\n{COOKIE_NOTICE}", f"site{n}")
            for n in (*CLEAN_DOC_IDS, 7)
        ),
        (SHORT, "too short", "site1"),
        (REPETITIVE, "again and " * 30, "site1"),
        (NEAR_COPY, f"{article(5)} indeed", "site1"),
        (LEAKY, f"{article(LEAKY)} {article(500, 15).upper()}", None),
        *((n, article(200), f"site{n}") for n in MIRROR_DOC_IDS),
        *EDGE_CASE_DOCUMENTS,
    ]
    full_rows = [
        (doc_id, text, None, source, len(text or "")) for doc_id, text, source in rows
    ]
    docs = with_conflicting_columns(
        create_literal_df(spark, full_rows, DOCUMENT_SCHEMA),
        "kept",
        "n_words",
        "others",
        "spans",
    )
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_result(stage(spark, docs, data_dir))
        results[name] = docs.collect()
    return results


def sorted_doc_ids(rows) -> list[int]:
    return sorted(row.doc_id for row in rows)


def test_each_stage_drops_only_expected_documents(outputs):
    retained_ids = CLEAN_DOC_IDS | {LONG, min(MIRROR_DOC_IDS)}
    assert sorted_doc_ids(outputs["quality_rules"]) == sorted(
        [*retained_ids | MIRROR_DOC_IDS, 7, NEAR_COPY, LEAKY]
    )
    assert sorted_doc_ids(outputs["line_dedup"]) == sorted(
        [*retained_ids, 7, NEAR_COPY, LEAKY]
    )
    assert sorted_doc_ids(outputs["near_dedup"]) == sorted([*retained_ids, LEAKY])
    assert sorted_doc_ids(outputs["decontamination"]) == sorted(retained_ids)
    assert {
        doc_id for block in outputs["source_mixing"] for doc_id in block.doc_ids
    } == retained_ids


def test_preserves_columns_and_propagates_text_edits(outputs):
    rows = {row.doc_id: row for row in outputs["decontamination"]}
    assert rows[3].__fields__ == outputs["input"][0].__fields__
    assert (rows[3].text, rows[200].text, rows[LONG].text) == (
        article(3),
        article(200),
        LONG_TEXT,
    )
    assert all(row.n_chars == len(row.text) for row in rows.values())
    assert {value for row in rows.values() for value in row[5:]} == {"mine"}


def test_empty_corpus_produces_empty_mix(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).collect() == []
