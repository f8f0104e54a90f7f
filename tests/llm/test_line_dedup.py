import pytest

from dealtrail.llm.line_dedup import remove_boilerplate
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns


def collect_texts_by_id(df) -> dict:
    return {row.doc_id: row.text for row in df.collect()}


def test_threshold_counts_distinct_sites_not_documents(spark):
    rows = [
        (1, "Accept  cookies\nfirst\n\nACCEPT cookies \r", "a"),
        (2, "second\naccept cookies\n", "b"),
        (3, "accept cookies", None),
        *((10 + n, "on two sites only\n", "ab"[n % 2]) for n in range(30)),
    ]
    cleaned_df = remove_boilerplate(documents(spark, rows), min_sites=3)
    actual = {row.doc_id: row[1:2] + row[3:] for row in cleaned_df.collect()}
    assert actual[1] == ("first\n", 2, 4)
    assert actual[2] == ("second\n", 1, 2)
    assert actual[3] == ("", 1, 2)
    assert actual[10] == ("on two sites only\n", 0, 0)


def test_keep_first_preserves_lines_in_first_document(spark):
    rows = [(doc_id, "a mirrored\narticle", f"site{doc_id}") for doc_id in (7, 3, 5)]
    cleaned_df = remove_boilerplate(
        documents(spark, rows), min_sites=3, keep_first=True
    )
    assert collect_texts_by_id(cleaned_df) == {3: "a mirrored\narticle", 5: "", 7: ""}


@pytest.mark.usefixtures("tiny_slices", "no_broadcasts")
def test_threshold_is_exact_with_low_precision_sketches(spark):
    site_counts = [3, *range(190, 211), 900]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            f"site{site}",
        )
        for site in range(900)
    ]
    cleaned_df = remove_boilerplate(
        documents(spark, rows), min_sites=200, sketch_bits=6
    )
    assert collect_texts_by_id(cleaned_df)[0].split("\n") == [
        f"on {n} sites" for n in site_counts if n < 200
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    boilerplate_rows = [
        (None, "own\nshared", "a"),
        (1, "shared\nown too", "b"),
        (1, "shared\nown too", "b"),
    ]
    docs = documents(spark, EDGE_CASE_DOCUMENTS + boilerplate_rows)
    cleaned_df = remove_boilerplate(
        with_conflicting_columns(docs, "hash", "n_lines_removed"), min_sites=2
    )
    rows = cleaned_df.collect()
    expected = [
        *EDGE_CASE_DOCUMENTS,
        (None, "own", "a"),
        (1, "own too", "b"),
        (1, "own too", "b"),
    ]
    assert sorted((row[:3] for row in rows), key=repr) == sorted(expected, key=repr)
    assert sum(row.n_lines_removed for row in rows) == 3
    assert {(row.hash, row.row, row["a.b c"]) for row in rows} == {("mine",) * 3}
