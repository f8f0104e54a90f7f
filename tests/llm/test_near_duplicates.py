"""Check near-duplicate clusters against a brute-force comparison of all pairs of texts."""

import random
import tracemalloc
from itertools import combinations

import numpy as np
import pytest

from dealtrail.llm import near_duplicates
from dealtrail.llm.components import find_component_roots
from dealtrail.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from dealtrail.llm.shingles import NO_OWNER, find_exclusive_owners_chunked
from dealtrail.llm.workspace import Workspace
from dealtrail.sources.frames import create_literal_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    ascii_lower,
    make_document_rows,
    prose,
    split_words,
    with_conflicting_columns,
)


def compute_reference_components(n_nodes: int, edges) -> list[int]:
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = (
            [low if root == high else root for root in roots] if low < high else roots
        )
    return roots


def brute_force_near_duplicates(texts: list[str]) -> list[tuple]:
    tokenized = [split_words(ascii_lower(text)) for text in texts]
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    edges = [
        (src, dst)
        for src, dst in combinations(range(len(texts)), 2)
        if 100 * len(shingles[src] & shingles[dst])
        >= 75 * len(shingles[src] | shingles[dst])
    ]
    roots = compute_reference_components(len(texts), edges)
    return [(n, len(shingles[n]), root, n == root) for n, root in enumerate(roots)]


def apply_random_edits(
    rng: random.Random, words: list[str], n_edits: int, vocab_size: int
) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(vocab_size)}"
    return words


@pytest.mark.usefixtures("tiny_slices", "no_broadcasts")
def test_clusters_near_threshold_match_brute_force(spark):
    """Repeatedly edited copies form chains and clusters that no single bucket centre connects."""
    rng, texts = random.Random(8), []
    for size, vocab_size in ((150, 2), (80, 10**6), (6, 10**6), (3, 10**6)):
        variants = [prose(rng, 90)]
        while len(variants) < size:
            parent = rng.choice(variants)
            variants.append(
                apply_random_edits(rng, parent, rng.randint(0, 4), vocab_size)
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        documents(spark, make_document_rows(texts)), tile_load=3_000
    )
    expected = brute_force_near_duplicates(texts)
    assert 20 < sum(row[3] for row in expected) < 200
    assert sorted(result_df.collect()) == expected


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    """All texts are 67% similar and collide in the same buckets, but only two are duplicates."""
    rng, probe_counts = random.Random(4), []
    template = prose(rng, 84)
    texts = [" ".join(template + prose(rng, 20, 10**9)) for _ in range(300)]
    texts.append(texts[17] + " more")
    original_compare = near_duplicates._compare

    def compare_spy(candidates_df, *args):
        probe_counts.append(
            candidates_df.where("is_probe").select("node").distinct().count()
        )
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    result_df = find_near_duplicates(documents(spark, make_document_rows(texts)))
    assert [
        (row.doc_id, row.component_id) for row in result_df.where("NOT kept").collect()
    ] == [(300, 17)]
    assert sum(probe_counts) < 30


def test_memory_stays_bounded_for_high_frequency_shingle():
    """Each chunk repeats shingle 0, has one unique shingle, and shares one with a distant chunk."""
    chunks = (
        (np.array([*[0] * 2_000, 1 + n, 5_000 + n % 500]), np.full(2_002, n))
        for n in range(1_000)
    )
    tracemalloc.start()
    hashes, owners = find_exclusive_owners_chunked(chunks, max_pending=10_000)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert hashes.tolist() == [*range(1_001), *range(5_000, 5_500)]
    assert owners.tolist() == [NO_OWNER, *range(1_000), *[NO_OWNER] * 500]
    assert peak_bytes < 2 << 20


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    first = prose(random.Random(1), 104)
    second = prose(random.Random(2), 104)
    word_lists = [first, first[:79], second, second[:78]]
    texts = [*map(" ".join, word_lists), "A b", "a\tB\n", "a b c", "É", "é"]
    actual = sorted(
        find_near_duplicates(documents(spark, make_document_rows(texts))).collect()
    )
    assert actual == brute_force_near_duplicates(texts)
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 4, 4, 6, 7, 8]


def test_keeps_one_document_per_cluster_for_edge_case_rows(spark):
    duplicates = [
        (9100, LONG_TEXT + " end", "x"),
        (None, "a row that is there twice over", "x"),
    ]
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS + duplicates), "kept", "node", "signature"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    rows = [row[:3] for row in deduped_df.collect()]
    assert sorted(rows, key=repr) == sorted(set(EDGE_CASE_DOCUMENTS), key=repr)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((159, leaf) for leaf in range(60, 160)),
        *((rng.randrange(160, 300), rng.randrange(160, 300)) for _ in range(90)),
    ]
    with Workspace(spark) as workspace:
        roots = find_component_roots(
            create_literal_df(spark, edges, "a long, b long"), workspace
        ).collect()
    expected = [
        pair
        for pair in enumerate(compute_reference_components(300, edges))
        if pair[0] != pair[1]
    ]
    assert sorted(roots) == expected
