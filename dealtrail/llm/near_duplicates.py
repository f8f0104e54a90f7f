"""Cluster near-duplicate documents using MinHash with LSH banding.

Buckets are never capped or expanded into all their pairs:

1. Texts with identical shingle sets are deduplicated into a single node.
2. Nodes that share an LSH bucket become candidates. Candidates with too many exclusive shingles
   (found in no other candidate) cannot reach the threshold and are pruned. This clears buckets
   filled by a common passage or template.
3. In each bucket, the node with the lowest fraction of exclusive shingles is the centre of a star
   graph. Comparing it with the other members connects a cluster of duplicates in linear time.
4. If a star still spans several components, the pairs that could merge them are compared in tiles
   of bounded size. Only this step can take quadratic time, when many texts fall just below the
   similarity threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    expr,
    first,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from dealtrail.llm import arrays
from dealtrail.llm.components import find_component_roots
from dealtrail.llm.rows import row_key, temp_column_name
from dealtrail.llm.shingles import (
    NO_OWNER,
    ShingleOwners,
    TileMember,
    MinHasher,
    SimilarityConfig,
    iter_shingle_sets,
    find_exclusive_owners,
    find_exclusive_owners_chunked,
    find_spanning_edges,
)
from dealtrail.llm.text import null_to_empty
from dealtrail.llm.workspace import Workspace, materialize_result
from dealtrail.operators.skew import salted_join

# Approximate limit on shingles plus signature values per tile side. A single text may exceed it.
MAX_TILE_LOAD = 200_000

_SHINGLES_PER_SHARD = 1 << 20
_LINKS_PER_BATCH = 10_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_load: int = MAX_TILE_LOAD,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    Shingles are word n-grams with A-Z lowercased; a text with too few words is a single shingle.
    Every match is verified on the full shingle sets, and the threshold is inclusive. `component_id`
    is the smallest id in the connected component, and the document with that id is kept.

    Null texts and texts without words never match. `component_id` is null only if the component has
    no non-null id. Duplicate rows each get the same result. Other columns are ignored, and empty
    input produces no rows.
    """
    return _cluster_documents(docs, similarity, tile_load).drop("row")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the kept documents with all their columns, deduplicated by id and text."""
    key_col = temp_column_name()
    kept_docs = _cluster_documents(docs, similarity, MAX_TILE_LOAD).where("kept")
    unique_docs = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return unique_docs.join(
        kept_docs.select(col("row").alias(key_col)).distinct(), key_col, "left_semi"
    ).drop(key_col)


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, tile_load: int
) -> DataFrame:
    texts = docs.select(row_key().alias("row"), null_to_empty("text").alias("text"))
    with Workspace(docs.sparkSession) as work:
        sketches = work.materialize(_compute_sketches(texts, similarity))
        nodes = work.materialize(_deduplicate_shingle_sets(sketches))
        roots = _find_connected_components(texts, nodes, similarity, tile_load, work)

        node_components = work.materialize(
            _with_components(nodes.select("node", "fingerprint", "first_id"), roots)
        )
        component_ids = work.materialize(
            node_components.groupBy("component").agg(
                F.min("first_id").alias("component_id")
            )
        )
        labelled_nodes = salted_join(
            node_components, component_ids, ["component"], "inner"
        )
        labelled_nodes = work.materialize(
            labelled_nodes.select("fingerprint", "component_id")
        )
        component_id = coalesce("component_id", "row.doc_id")
        return materialize_result(
            salted_join(
                sketches.drop("signature"), labelled_nodes, ["fingerprint"], "left"
            ).select(
                "row",
                col("row.doc_id"),
                "n_shingles",
                component_id.alias("component_id"),
                equal_null("row.doc_id", component_id).alias("kept"),
            )
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(similarity)
        for batch in filter(len, batches):
            sketches = [
                (
                    len(shingles),
                    xxhash.xxh3_128_digest(shingles),
                    hasher.signature(shingles),
                )
                for shingles in iter_shingle_sets(
                    batch["text"], similarity.shingle_words
                )
            ]
            columns = [batch["row"], *map(pa.array, zip(*sketches, strict=True))]
            yield pa.record_batch(
                columns, ["row", "n_shingles", "fingerprint", "signature"]
            )

    row_type = dict(texts.dtypes)["row"]
    schema = f"row {row_type}, n_shingles long, fingerprint binary, signature binary"
    return texts.mapInArrow(sketch_batches, schema)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return a `node` id and a representative `row` for each distinct non-empty shingle set."""
    return (
        sketches.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("row.doc_id").alias("first_id"),
            *(first(name).alias(name) for name in ("row", "n_shingles", "signature")),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_connected_components(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    tile_load: int,
    work: Workspace,
) -> DataFrame:
    """Return the component `root` of each `node` that is connected to a smaller node id."""
    memberships = _find_shared_lsh_buckets(nodes, similarity, work)
    sets = work.materialize(
        _build_candidate_sets(texts, nodes, memberships, similarity, work)
    )
    candidates = work.materialize(_prune_candidates(sets, similarity))
    stars = _build_stars(memberships, candidates, work)

    initial_stars = stars.withColumns(
        {"component": col("node"), "is_probe": col("node") == col("centre")}
    )
    edges = _compare(initial_stars, sets, similarity, tile_load, work)
    roots = find_component_roots(edges, work)

    unresolved_stars = _find_unresolved_stars(stars, roots, work)
    if unresolved_stars.isEmpty():
        return roots
    edges = _compare(unresolved_stars, sets, similarity, tile_load, work)
    return roots if edges.isEmpty() else find_component_roots(roots.union(edges), work)


def _with_components(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    nodes_with_roots = nodes.join(roots, "node", "left")
    return nodes_with_roots.withColumn("component", coalesce("root", "node")).drop(
        "root"
    )


def _find_shared_lsh_buckets(
    nodes: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Return (`node`, `bucket`) pairs for LSH buckets (band hashes) with more than one member."""
    band_bytes = 4 * similarity.band_hashes
    buckets = transform(
        sequence(lit(0), lit(similarity.bands - 1)),
        lambda band: xxhash64(
            band, substring("signature", band * band_bytes + 1, lit(band_bytes))
        ),
    )
    memberships = nodes.select("node", explode(buckets).alias("bucket"))
    shared_buckets = work.materialize(
        memberships.groupBy("bucket").count().where("count > 1").drop("count")
    )
    return work.materialize(
        salted_join(memberships, shared_buckets, ["bucket"], "left_semi")
    )


def _build_candidate_sets(
    texts: DataFrame,
    nodes: DataFrame,
    memberships: DataFrame,
    similarity: SimilarityConfig,
    work: Workspace,
) -> DataFrame:
    """Compute full shingle sets for candidates only, as a set is twice the size of its text."""

    @arrow_udf("binary")
    def compute_shingles(text_batch: pa.Array) -> pa.Array:
        sets = iter_shingle_sets(text_batch, similarity.shingle_words)
        return pa.array([hashes.tobytes() for hashes in sets], pa.binary())

    candidates = nodes.join(memberships.select("node").distinct(), "node", "left_semi")
    candidates = work.materialize(
        candidates.select("node", "row", "n_shingles", "signature")
    )
    return (
        texts.dropDuplicates(["row"])
        .join(candidates, "row")
        .select(
            "node",
            "n_shingles",
            "signature",
            compute_shingles("text").alias("shingles"),
        )
    )


def _prune_candidates(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the candidates that can still match, with their `load`, `own_share` and `is_core`.

    Shingles exclusive to one text add to the union but never to the intersection. A Jaccard
    threshold t allows (1 - t) / t exclusive shingles per shared shingle across both texts. At least
    one text in each matching pair, a core text, therefore uses at most half of that budget.
    """
    min_percent = similarity.min_percent
    n_exclusive = col("own")
    n_shingles = col("n_shingles")
    exclusive_budget = (100 - min_percent) * (n_shingles - n_exclusive)
    return (
        sets.select("node", "n_shingles")
        .join(_count_exclusive_shingles(sets), "node", "left")
        .fillna(0, ["own"])
        .where(min_percent * n_exclusive <= exclusive_budget)
        .select(
            "node",
            (n_shingles + similarity.hashes).alias("load"),
            (n_exclusive / n_shingles).alias("own_share"),
            (2 * min_percent * n_exclusive <= exclusive_budget).alias("is_core"),
        )
    )


def _count_exclusive_shingles(sets: DataFrame) -> DataFrame:
    """Return a lower bound (`own`) on the number of shingles exclusive to each `node`.

    Hashes are truncated to 32 bits within a shard. This is safe because a collision can only make
    an exclusive shingle look shared.
    """
    n_shards = math.ceil(
        (sets.agg(F.sum("n_shingles")).first()[0] or 1) / _SHINGLES_PER_SHARD
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.split_batch(batch, "shingles", 8 * _SHINGLES_PER_SHARD):
                hashes, offsets = arrays.unpack_binary(chunk["shingles"], np.uint64)
                hashes, owners = find_exclusive_owners(
                    hashes, np.repeat(chunk["node"], np.diff(offsets))
                )
                shard_ids, offsets = arrays.run_length_encode(
                    arrays.assign_shards(hashes, n_shards)
                )
                yield pa.record_batch(
                    {
                        "shard": shard_ids,
                        "hashes": arrays.pack_binary(hashes.astype(np.uint32), offsets),
                        "owners": arrays.pack_binary(owners, offsets),
                    }
                )

    def unpack_owners(batch: pa.RecordBatch) -> ShingleOwners:
        hashes, _ = arrays.unpack_binary(batch["hashes"], np.uint32)
        return hashes, arrays.unpack_binary(batch["owners"], np.int64)[0]

    def count_by_owner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, owners = find_exclusive_owners_chunked(
            map(unpack_owners, batches), 2 * _SHINGLES_PER_SHARD
        )
        owners, counts = np.unique(owners[owners != NO_OWNER], return_counts=True)
        owner_shards = arrays.assign_shards(
            arrays.extend_hash(owners.view(np.uint64), 0), n_shards
        )
        order = np.argsort(owner_shards, kind="stable")
        shard_ids, offsets = arrays.run_length_encode(owner_shards[order])
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "owners": arrays.pack_binary(owners[order], offsets),
                "counts": arrays.encode_varints(counts[order], offsets),
            }
        )

    def sum_partial_counts(shard: pa.Table) -> pa.Table:
        owners, owner_indices = np.unique(
            arrays.unpack_binary(shard["owners"], np.int64)[0], return_inverse=True
        )
        exclusive_counts = np.bincount(
            owner_indices, arrays.decode_varints(shard["counts"])
        )
        return pa.table({"node": owners, "own": exclusive_counts.astype(np.int64)})

    return (
        sets.select("node", "shingles")
        .mapInArrow(partition_shingles, "shard long, hashes binary, owners binary")
        .groupBy("shard")
        .applyInArrow(count_by_owner, "shard long, owners binary, counts binary")
        .groupBy("shard")
        .applyInArrow(sum_partial_counts, "node long, own long")
    )


def _build_stars(
    memberships: DataFrame, candidates: DataFrame, work: Workspace
) -> DataFrame:
    """Pair each candidate with each distinct `centre` of its buckets, including self-pairs."""
    members = work.materialize(memberships.join(candidates, "node"))
    centres = work.materialize(
        members.groupBy("bucket")
        .agg(F.min(struct("own_share", "node")).alias("best"), count("*").alias("size"))
        .where("size > 1")
        .select("bucket", col("best.node").alias("centre"))
    )
    star_members = salted_join(members, centres, ["bucket"], "inner")
    return work.materialize(
        star_members.select("centre", "node", "load", "is_core").distinct()
    )


def _find_unresolved_stars(
    stars: DataFrame, roots: DataFrame, work: Workspace
) -> DataFrame:
    """Return the members of multi-component stars, flagging enough probes to find missing edges.

    Any missing edge has an endpoint outside the star's largest component, and also a core endpoint.
    Either group is sufficient as the probe side, so the one with the smaller load is used.
    """
    members = work.materialize(_with_components(stars.where("node != centre"), roots))
    core_load = F.sum(col("load") * col("is_core").cast("int"))
    star_stats = work.materialize(
        members.groupBy("centre", "component")
        .agg(F.sum("load").alias("load"), core_load.alias("core_load"))
        .groupBy("centre")
        .agg(
            max_by("component", "load").alias("largest"),
            (F.sum("load") - F.max("load")).alias("outside_load"),
            F.sum("core_load").alias("core_load"),
        )
        .where("outside_load > 0 AND core_load > 0")
    )
    is_probe = "IF(core_load < outside_load, is_core, component != largest) AS is_probe"
    members_with_stats = salted_join(members, star_stats, ["centre"], "inner")
    return work.materialize(
        members_with_stats.selectExpr("centre", "node", "load", "component", is_probe)
    )


def _compare(
    stars: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    tile_load: int,
    work: Workspace,
) -> DataFrame:
    """Find edges between components by comparing each star's probes with all its members.

    Both sides are hash-partitioned. Each tile pairs a probe partition with a member partition, so
    a star of any size is distributed across as many tasks as it needs.
    """

    def count_partitions(load: Column) -> Column:
        return ceil(F.sum(least(load, lit(tile_load))) / tile_load)

    grid_sizes = work.materialize(
        stars.groupBy("centre").agg(
            count_partitions(col("load") * col("is_probe").cast("int")).alias("height"),
            count_partitions(col("load")).alias("width"),
        )
    )
    tile_coords_sql = """
        concat(
            transform(sequence(0, height - 1), y ->
                struct(y AS y, pmod(xxhash64(node), width) AS x, false AS probes)),
            IF(is_probe, transform(sequence(0, width - 1), x ->
                struct(pmod(xxhash64(node), height) AS y, x AS x, true AS probes)), array())
        )
    """
    tile_keys = ["centre", "y", "x"]
    tiles = (
        salted_join(stars, grid_sizes, ["centre"], "inner")
        .join(sets, "node")
        .select(
            "centre",
            inline(expr(tile_coords_sql)),
            "component",
            "signature",
            "shingles",
        )
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        edges = (
            edge
            for _, members in groupby(rows, itemgetter(0, 1, 2))
            for edge in find_spanning_edges(
                [TileMember(*row[3:]) for row in members], similarity
            )
        )
        while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(edge_batch, np.int64).T), ["one", "other"]
            )

    return work.materialize(tiles.mapInArrow(find_edges, "one long, other long"))
