"""Mix sources by target weight into shards of fixed-length word blocks.

Each source's documents are shuffled, concatenated and split into blocks. Each shard samples how
many of its slots to allocate to each source. A source's draws then follow a pseudorandom
permutation of its blocks, reshuffled every epoch, so no block repeats until all have been used.
All randomness comes from hashing the data and the seed, so reruns and task retries are
deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from dealtrail.llm.rows import row_key
from dealtrail.llm.text import words
from dealtrail.llm.workspace import Workspace, materialize_result
from dealtrail.operators.joins import union_by_name
from dealtrail.operators.skew import salted_join
from dealtrail.operators.timeline import Timeline, position, sum_before

_SHUFFLE_PASSES = 64
_ORDER_BITS = 40
_ROWS_PER_CHUNK = 256


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `volume` times the corpus size, capped at `max_epochs` per source."""

    volume: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.volume, self.max_epochs) < 0
            or min(self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(f"Not a usable recipe: {self}")


@dataclass(frozen=True)
class MixPlan:
    """Each document's offset within its source, and the document `spans` assigned to each slot."""

    texts: DataFrame
    placements: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `source` per input row."""
        join_keys = ["number", "offset", "size"]
        words_taken = self.spans.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        usage_df = self.placements.join(words_taken, join_keys, "left").fillna(
            0, ["taken"]
        )
        return usage_df.select(
            "row.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return one block per `shard` and `slot`, with its `text` and provenance."""
        span = struct(
            "shard", "slot", "source", "epoch", "place", "first_word", "n_words"
        )
        spans_by_doc = self.spans.groupBy("number", "offset", "row").agg(
            collect_list(span).alias("spans")
        )
        passage = concat_ws(" ", F.slice("words", col("first_word") + 1, "n_words"))
        passages = (
            spans_by_doc.join(self.texts.dropDuplicates(["row"]), "row")
            .select("row.doc_id", words("text").alias("words"), "spans")
            .select("doc_id", "words", inline("spans"))
            .withColumn(
                "passage", struct("place", "doc_id", "n_words", passage.alias("text"))
            )
        )
        return (
            passages.groupBy("shard", "slot", "source", "epoch")
            .agg(
                F.sum("n_words").alias("n_words"),
                sort_array(collect_list("passage")).alias("passages"),
            )
            .withColumns(
                {
                    "doc_ids": col("passages.doc_id"),
                    "doc_words": col("passages.n_words"),
                    "text": concat_ws(" ", "passages.text"),
                }
            )
            .drop("passages")
        )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of all documents, given the `weight` of each `source`. Sizes are in words.

    Each source contributes its target size, rounded to the nearest word; sources without a positive
    weight contribute nothing. Every block is full except a source's last block and the block that
    reaches its target. No word is sampled more than `ceil(max_epochs)` times. The number of sources
    is unbounded.

    Null is treated as a distinct source. If a source has several weights, the maximum is used. Null
    and empty texts have size 0. Duplicate rows are separate documents and may be sampled in
    different amounts. Other columns are ignored, and empty input produces an empty mix.
    """
    key = row_key().alias("row")
    source = col("source").cast("string").alias("source")
    with Workspace(docs.sparkSession) as work:
        size = F.size(words("text")).cast("long").alias("size")
        doc_sizes = work.materialize(docs.select(key, source, size))
        source_stats = work.materialize(
            union_by_name(
                [doc_sizes, weights.select(source, col("weight").cast("double"))]
            )
            .groupBy("source")
            .agg(
                F.sum("size").alias("source_size"),
                count("size").alias("documents"),
                greatest(F.max("weight"), lit(0.0)).alias("weight"),
            )
            .where("documents > 0")
        )
        sources = work.materialize(
            _with_draw_quotas(
                _with_target_sizes(source_stats, config), config.block_words
            )
        )
        source_lookup = sources.select(
            "source", "number", "source_size", "target", "documents"
        )
        placements = materialize_result(
            _with_shuffled_offsets(
                salted_join(doc_sizes, source_lookup, ["source"], "inner"), config.seed
            )
        )
        slots = materialize_result(
            _assign_slots(
                _assign_draws_to_shards(sources, config, work), sources, config
            )
        )
    return MixPlan(
        docs.select(key, "text"),
        placements,
        _build_slot_spans(placements, slots, config.block_words),
    )


def write_shards(blocks: DataFrame, output_path: str) -> None:
    """Write blocks to a new directory as one Parquet file per shard, sorted by slot."""
    sorted_blocks = blocks.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_blocks.write.partitionBy("shard").parquet(output_path)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of 0 to `size - 1`, without a lookup table.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which works for any size: each
    pass pairs up all indexes, and a hash of each pair decides whether to swap them.
    """

    def swap_or_not(current_index: Column, pass_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, pass_number), size) - current_index, size)
        should_swap = xxhash64(key, pass_number, greatest(current_index, partner)) < 0
        return when(should_swap, partner).otherwise(current_index)

    return aggregate(sequence(lit(1), lit(_SHUFFLE_PASSES)), index, swap_or_not)


def _with_target_sizes(source_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target` size, allocating by weight and redistributing any excess over caps.

    Sources reach their caps in order of size-to-weight ratio. Capping the first few raises the
    words per unit weight of the rest, while capping too many lowers it, so the maximum over all
    prefixes is the correct rate.
    """
    total_words, total_weight = source_stats.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    weighted_sources = source_stats.where("weight > 0").withColumn(
        "ratio", expr("source_size / weight")
    )
    prefix_sums = Timeline.of(weighted_sources, [], ["ratio", "source"]).measure(
        size_before=sum_before("source_size"), weight_before=sum_before("weight")
    )
    remaining_words = config.volume * (total_words or 0) - config.max_epochs * col(
        "size_before"
    )
    remaining_weight = greatest(total_weight - col("weight_before"), "weight")
    words_per_weight = (
        prefix_sums.rows.agg(F.max(remaining_words / remaining_weight)).first()[0]
        or 0.0
    )
    target = least(
        config.max_epochs * col("source_size"), words_per_weight * col("weight")
    )
    return source_stats.withColumn("target", target)


def _with_draw_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's `number`, word `quota`, block count (`blocks`) and draw count (`wanted`)."""

    def block_count_sql(n_words: str) -> str:
        return f"(({n_words}) + {block_words - 1}) DIV {block_words}"

    draw_count_sql = (
        f"(quota DIV source_size) * blocks + {block_count_sql('quota % source_size')}"
    )
    quotas = (
        sources.withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", expr(block_count_sql("source_size")))
        .withColumn("wanted", expr(f"IF(quota = 0, 0, {draw_count_sql})"))
    )
    ordered_sources = Timeline.of(quotas, [], ["source"])
    return ordered_sources.measure(
        number=position(), wanted_before=sum_before("wanted")
    ).rows


def _with_shuffled_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Add each document's word `offset` in a shuffled ordering of its source.

    A source with n documents is split into sqrt(n) buckets (`stretch`). Running sums are computed
    within each bucket and over the bucket totals, so no window partition exceeds about sqrt(n) rows.
    """
    sort_key = shiftrightunsigned(xxhash64(lit(seed), "row"), 64 - _ORDER_BITS)
    bucket = shiftright(sort_key * floor(sqrt("documents")), _ORDER_BITS)
    bucketed_docs = docs.withColumn("stretch", bucket)

    def words_before(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    bucket_starts = (
        bucketed_docs.groupBy("number", "stretch")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "start", words_before(Window.partitionBy("number").orderBy("stretch"))
        )
        .drop("size")
    )
    local_offset = words_before(
        Window.partitionBy("number", "stretch").orderBy(sort_key, "row")
    )
    placements = bucketed_docs.join(bucket_starts, ["number", "stretch"]).withColumn(
        "offset", col("start") + local_offset
    )
    return placements.drop("documents", "stretch", "start")


def _assign_draws_to_shards(
    sources: DataFrame, config: MixConfig, work: Workspace
) -> DataFrame:
    """Assign a `shard` to each source `number` and `draw`. Draws are zero-based within a source.

    Per-shard counts are multinomial: each source owns one `ticket` per required draw, and each slot
    samples a ticket by hash. Sampling variance leaves some sources over quota and others under by
    the same total, so the last draws of oversampled sources are reassigned to undersampled ones.
    """
    total_draws = sources.agg(F.sum("wanted")).first()[0] or 0
    tickets = _repeat_rows(sources, "wanted").selectExpr(
        "wanted_before + turn AS ticket", "number"
    )
    samples = sources.sparkSession.range(total_draws).select(
        expr(f"id DIV {config.shard_blocks} AS shard"),
        pmod(xxhash64(lit(config.seed), "id"), lit(max(total_draws, 1))).alias(
            "ticket"
        ),
    )
    shard_counts = work.materialize(
        samples.join(tickets, "ticket").groupBy("shard", "number").count()
    )

    source_totals = work.materialize(
        union_by_name([shard_counts, sources.select("number", "wanted")])
        .groupBy("number")
        .agg(zeroifnull(F.sum("count")).alias("drawn"), F.max("wanted").alias("wanted"))
        .withColumn("surplus", expr("greatest(drawn - wanted, 0)"))
        .withColumn("lack", expr("greatest(wanted - drawn, 0)"))
    )
    imbalances = Timeline.of(source_totals, [], ["number"]).measure(
        surplus_before=sum_before("surplus"), lack_before=sum_before("lack")
    )
    draw_ranges = Timeline.of(shard_counts, ["number"], ["shard"]).measure(
        first_draw=sum_before("count")
    )
    draw_ranges = work.materialize(
        salted_join(draw_ranges.rows, imbalances.rows, ["number"], "inner")
    )
    draws = _repeat_rows(draw_ranges, "count").withColumn(
        "draw", expr("first_draw + turn")
    )
    surplus_draws = draws.where("draw >= wanted").selectExpr(
        "surplus_before + draw - wanted swap", "shard"
    )
    missing_draws = _repeat_rows(imbalances.rows, "lack").selectExpr(
        "lack_before + turn AS swap", "number", "drawn + turn AS draw"
    )
    retained_draws = draws.where("draw < wanted").select("shard", "number", "draw")
    return work.materialize(
        retained_draws.unionByName(
            surplus_draws.join(missing_draws, "swap").drop("swap")
        )
    )


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, indexed from 0 in `turn`. Large counts span many tasks."""
    chunk_end_sql = f"least(chunk + {_ROWS_PER_CHUNK}, {count_col}) - 1"
    return (
        df.where(f"{count_col} > 0")
        .withColumn(
            "chunk", expr(f"explode(sequence(0L, {count_col} - 1, {_ROWS_PER_CHUNK}))")
        )
        .repartition(*df.columns, "chunk")
        .withColumn("turn", expr(f"explode(sequence(chunk, {chunk_end_sql}))"))
    )


def _assign_slots(draws: DataFrame, sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return each shard slot's source `number`, `epoch`, `block` and remaining quota (`room`)."""
    seed = lit(config.seed)
    block_words = config.block_words
    epoch = expr("draw DIV blocks")
    draw_in_epoch = expr("draw % blocks")
    full_blocks = expr(f"source_size DIV {block_words}")
    shuffled_block = permute_index(
        draw_in_epoch, full_blocks, xxhash64(seed, "number", epoch)
    )
    sort_keys = (xxhash64(seed, "number", "draw"), "number", "draw")
    # The partial block comes last in each epoch, so the draw index determines the words consumed.
    return salted_join(draws, sources, ["number"], "inner").select(
        "shard",
        (row_number().over(Window.partitionBy("shard").orderBy(*sort_keys)) - 1).alias(
            "slot"
        ),
        "number",
        epoch.alias("epoch"),
        when(draw_in_epoch < full_blocks, shuffled_block)
        .otherwise(draw_in_epoch)
        .alias("block"),
        (col("quota") - epoch * col("source_size") - draw_in_epoch * block_words).alias(
            "room"
        ),
    )


def _build_slot_spans(
    placements: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    """Return each slot's spans: `n_words` from a document's `first_word`, at slot offset `place`."""
    blocks = expr(
        f"explode(sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words}))"
    )
    relative_offset = col("offset") - col("block") * block_words
    start = greatest(relative_offset, lit(0))
    end = least(relative_offset + col("size"), lit(block_words), col("room"))
    return (
        placements.where("size > 0")
        .select("row", "source", "number", "offset", "size", blocks.alias("block"))
        .join(slots, ["number", "block"])
        .withColumns(
            {
                "place": start,
                "first_word": start - relative_offset,
                "n_words": end - start,
            }
        )
        .where("n_words > 0")
        .drop("room")
    )
