import math
import random
import statistics
from collections import Counter
from itertools import cycle

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from dealtrail.llm import queries
from dealtrail.llm.mixing import MixConfig, mix_sources, permute_index, write_shards
from dealtrail.sources.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    split_words,
    with_conflicting_columns,
)

WEIGHTS = {"big": 1, "small": 4, None: 1, "absent": 9}
RECIPE = MixConfig(volume=1.2, max_epochs=2, block_words=16, shard_blocks=40)


def make_weights_df(spark, weights):
    return create_literal_df(spark, weights.items(), "source string, weight int")


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    """Compute the default config's targets by capping and redistributing until convergence."""
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {source: weights[source] for source in sizes.keys() - capped.keys()}
        scale = remaining_budget / sum(uncapped.values())
        over_cap = {
            name: 2 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 2 * sizes[name]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    """Return synthetic documents in which each word encodes its document ID and position."""
    rng = random.Random(9)
    sources = rng.choices(["big", "small", None, "unweighted"], [6, 1, 3, 1], k=400)
    return [
        (
            doc_id,
            " \n".join(f"{doc_id}.{position}" for position in range(rng.randrange(70))),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(documents(spark, rows), make_weights_df(spark, WEIGHTS), RECIPE)


@pytest.fixture(scope="module")
def blocks(mix):
    return sorted(mix.blocks().collect())


@pytest.mark.usefixtures("tiny_slices", "no_broadcasts")
def test_targets_match_reference_with_skewed_sources(spark):
    rng = random.Random(1)
    sizes = Counter()
    sampled_counts = Counter()
    sources = ["hot" if n % 3 == 0 else f"s{rng.randrange(1000)}" for n in range(3000)]
    rows = [
        (n, "word " * rng.randrange(300), source) for n, source in enumerate(sources)
    ]
    docs = documents(spark, rows)
    config = MixConfig(1.5, 2, block_words=50, shard_blocks=10)
    usage = (
        mix_sources(docs, queries.build_default_weights(docs), config).usage().collect()
    )
    for row in usage:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = compute_reference_targets(
        sizes, dict(zip(sorted(sizes), cycle((3, 1, 2))))
    )
    assert {row.source: row.source_size for row in usage} == dict(sizes)
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert dict(sampled_counts) == pytest.approx(targets, abs=0.5)
    assert len(usage) == 3000 and all(row.taken <= 2 * row.size for row in usage)


def test_block_contents_match_reported_usage(rows, mix, blocks):
    word_counts = Counter(word for block in blocks for word in block.text.split(" "))
    assert max(word_counts.values()) == 2
    assert word_counts.keys() <= {word for _, text, _ in rows for word in text.split()}
    sampled_counts = Counter(int(word.split(".")[0]) for word in word_counts.elements())
    usage = mix.usage().collect()
    assert {row.doc_id: row.taken for row in usage} == {
        row[0]: sampled_counts[row[0]] for row in rows
    }
    for source, target in {(row.source, row.target) for row in usage}:
        assert sum(block.n_words for block in blocks if block.source == source) == int(
            target
        )


def test_blocks_and_shards_have_configured_sizes(blocks):
    assert [(block.shard, block.slot) for block in blocks] == [
        divmod(index, 40) for index in range(len(blocks))
    ]
    assert all(
        len(block.text.split()) == block.n_words == sum(block.doc_words)
        for block in blocks
    )
    assert (
        max(Counter(block.source for block in blocks if block.n_words != 16).values())
        <= 2
    )


def test_writes_one_file_per_shard_sorted_by_slot(mix, blocks, tmp_path):
    write_shards(mix.blocks(), f"{tmp_path}/mix")
    (file,) = tmp_path.glob("mix/shard=3/*.parquet")
    assert pq.read_table(file)["text"].to_pylist() == [
        block.text for block in blocks if block.shard == 3
    ]


def test_first_epoch_covers_entire_source_without_repeats(rows, blocks):
    first_epoch = [
        block for block in blocks if block.source is None and block.epoch == 0
    ]
    words = [word for block in first_epoch for word in block.text.split()]
    source_text = " ".join(text for _, text, source in rows if source is None)
    assert sorted(words) == sorted(source_text.split())


def test_source_counts_per_shard_vary_like_multinomial_draws(blocks):
    fraction = sum(block.source == "big" for block in blocks) / len(blocks)
    per_shard = Counter(block.shard for block in blocks if block.source == "big")
    counts = [per_shard[shard] for shard in range(len(blocks) // 40 - 2)]
    assert (
        0.5 < statistics.stdev(counts) / math.sqrt(40 * fraction * (1 - fraction)) < 1.6
    )


def test_output_is_independent_of_input_order_and_partitioning(spark, rows, blocks):
    docs = documents(spark, rows[::-1]).repartition(3)
    rerun = mix_sources(docs, make_weights_df(spark, WEIGHTS), RECIPE)
    assert sorted(rerun.blocks().collect()) == blocks


def test_permute_index_is_bijective_and_depends_on_key(spark):
    indexes_df = spark.range(1, 40).selectExpr(
        "id AS size", "explode(sequence(0L, id - 1)) AS at"
    )
    permuted_cols = [permute_index(col("at"), col("size"), lit(key)) for key in (1, 2)]
    rows = indexes_df.select("size", "at", *permuted_cols).collect()
    assert sorted(row[:2] for row in rows) == sorted((row[0], row[2]) for row in rows)
    assert sum(row[2] in (row[1], row[3]) for row in rows) < 0.2 * len(rows)


def test_treats_edge_case_rows_as_separate_documents(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "size", "number", "offset", "target"
    )
    mix = mix_sources(
        docs,
        make_weights_df(spark, {"odd": 1, None: 1}),
        MixConfig(volume=9, max_epochs=2),
    )
    sizes = [
        (doc_id, len(split_words(text))) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    usage = mix.usage().collect()
    assert sorted((row[:2] for row in usage), key=repr) == sorted(sizes, key=repr)
    assert all(row.taken == 2 * row.size for row in usage)
    word_counts = Counter(
        word for block in mix.blocks().collect() for word in split_words(block.text)
    )
    assert word_counts == Counter(
        word for _, text, _ in EDGE_CASE_DOCUMENTS * 2 for word in split_words(text)
    )


def test_default_weights_follow_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "a", source) for source in ("b", None, "é", "B", "a", "a")]
    )
    weights = dict(queries.build_default_weights(docs).collect())
    assert weights == {"B": 3, "a": 1, "b": 2, "é": 3, None: 1}
