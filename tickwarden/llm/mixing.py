"""Mix sources to target weights using only DataFrame operations.

Each source is a stream of documents in hash order, repeated as needed, truncated at its target and split
into blocks of roughly equal word count. This gives an exact block quota per source. A splitting tree
recursively bisects the range of output shards, and at each node a multivariate hypergeometric draw decides
how many blocks of each source go left. This reproduces the distribution of a global block shuffle from
counts alone. Each shard then takes its own range of the source's permuted blocks and shuffles locally.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.corpus import SAMPLE_HASH_RANGE, WORD_PATTERN, deduplicate_documents
from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.ordered import OrderedFrame, running_sum
from tickwarden.workspace import materialize

# Each tree node is one row, so larger source counts are spread over several trees that share the shards.
SOURCES_PER_TREE = 256
LEVELS_PER_SHUFFLE = 6
# A prime larger than any quota, so that multiplying by it permutes the block numbers.
STRIDE = (1 << 61) - 1


@dataclass(frozen=True)
class Mix:
    """A plan for mixing sources into shards.

    `documents` has `doc_id`, `source` and the word counts `size`, `source_size` and `target`. `quotas`
    has the number of `blocks` each `shard` takes from each `source`. `draws` has one row per occurrence
    of a document, with its `epoch`, `block`, `shard` and `place` (the sort key within the shard).
    """

    documents: DataFrame
    quotas: DataFrame
    draws: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """Return `documents` with the words each contributes (`taken`) and its number of `copies` in the mix."""
        copy_counts = self.draws.groupBy("doc_id").agg(F.count("*").alias("copies"))
        joined = self.documents.join(copy_counts, "doc_id", "left").fillna(
            0, ["copies"]
        )
        return joined.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )

    def rows(self, docs: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return `shard`, `doc_id` and `columns` of `docs` for each draw, in one shuffled partition per shard."""
        extra_columns = [name for name in columns if name not in ("doc_id", "shard")]
        draws = self.draws.selectExpr("doc_id", "shard", "place AS _place")
        sharded = (
            deduplicate_documents(docs, extra_columns)
            .join(draws, "doc_id")
            .repartitionById(self.shards, "shard")
        )
        return sharded.sortWithinPartitions("_place", "doc_id").select(
            "shard", "doc_id", *extra_columns
        )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weights`, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = (
        OrderedFrame.of(sources, [], [F.asc_nulls_last("source")])
        .numbered("number")
        .rows
    )
    weight_idx = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", F.lit(list(map(float, weights)))[weight_idx].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_words: int = 1 << 24,
    min_shards: int = 64,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `share` times the word count of `docs`, split across sources by `weights` (`source`, `weight`).

    Each target is capped at `max_epochs` times the source size, and the excess is redistributed by weight.
    Documents are never split, so a source misses its target by at most half a document plus one word, and
    its documents' copy counts differ by at most one. The plan is deterministic given the rows and `seed`.

    Null is treated as a regular source. Sources without a positive weight, and null or blank texts, are
    never sampled. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    word_count = (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = materialize(deduplicate_documents(docs, ["source", word_count]))
    sources = materialize(_with_targets(doc_sizes, weights, share, max_epochs))
    source_count, total_words = sources.agg(F.count("*"), F.sum("target")).first()
    num_shards = max(min_shards, math.ceil((total_words or 0) / shard_words))

    sources = sources.withColumn("wanted", F.round("target").cast("bigint"))
    totals = sources.selectExpr(
        "source", f"(wanted + {block_words - 1}) DIV {block_words} AS blocks"
    )
    quotas = split_quotas(
        totals, num_shards, math.ceil(source_count / SOURCES_PER_TREE) or 1, seed
    )
    blocks = quotas.selectExpr(
        "*", "explode(sequence(first, first + blocks - 1)) AS slot"
    ).selectExpr(
        "source",
        "shard",
        f"bigint(pmod(CAST(slot AS decimal(18)) * {STRIDE} + xxhash64({seed}, source), quota)) AS block",
    )

    ordered_docs = OrderedFrame.of(
        doc_sizes, ["source"], [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    )
    documents = materialize(
        null_safe_join(
            ordered_docs.running(end=running_sum("size")).rows, sources, ["source"]
        )
    )
    # Assign each document to the block that contains its middle word.
    occurrences = documents.filter("size > 0").selectExpr(
        "*", f"explode(sequence(0, {max_epochs - 1})) AS epoch"
    )
    occurrences = occurrences.withColumn(
        "middle", F.expr("epoch * source_size + end - size + size DIV 2")
    ).filter("middle < wanted")
    occurrences = occurrences.selectExpr(
        "doc_id",
        "epoch",
        "source",
        f"middle DIV {block_words} AS block",
        f"xxhash64({seed}, epoch, doc_id) AS place",
    )
    # Force a sort-merge join: Spark would estimate `blocks` from the few pre-explode quota rows and broadcast it.
    draws = null_safe_join(
        occurrences, blocks.hint("merge"), ["source", "block"], "inner"
    )
    return Mix(documents.drop("end", "wanted"), quotas, draws, num_shards)


def _with_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weights = weights.filter("weight > 0 AND weight < double('inf')")
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        null_safe_join(sources, weights, ["source"]).fillna(0.0, ["weight"])
    )
    weight = F.col("weight")
    capacity = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(
        0.0
    )

    scale = 0.0
    while True:
        is_capped = capacity <= scale * weight
        remaining_words = share * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0.0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "source",
                "source_size",
                F.least(capacity, scale * weight).alias("target"),
            )
        scale = next_scale


def split_quotas(
    totals: DataFrame, num_shards: int, num_trees: int = 1, seed: int = 0
) -> DataFrame:
    """Randomly split the `blocks` of each `source` across shards whose sizes differ by at most one block per tree.

    Returns `shard`, `source`, the source's total `quota`, and the shard's range of `blocks` slots starting at `first`.
    """
    roots = totals.filter("blocks > 0").groupBy(
        F.pmod(F.xxhash64("source"), F.lit(num_trees)).alias("tree")
    )
    nodes = roots.agg(
        F.sum("blocks").alias("tree_blocks"),
        F.expr(
            "sort_array(collect_list(struct(source, blocks AS quota, 0L AS first, blocks))) AS parts"
        ),
    ).selectExpr("*", "0 AS low", f"{num_shards} AS high")

    def blocks_before(shard: str) -> str:
        return f"((CAST(tree_blocks AS decimal(19)) * {shard} + pmod(xxhash64(tree), {num_shards})) DIV {num_shards})"

    def build_child_sql(low: str, high: str, first: str, blocks: str) -> str:
        part = f"struct(part.source AS source, part.quota AS quota, {first} AS first, {blocks} AS blocks)"
        parts = f"filter(zip_with(parts, lefts, (part, left) -> {part}), part -> part.blocks > 0)"
        return f"struct({low} AS low, {high} AS high, {parts} AS parts)"

    # For each source in turn, sample how many of the left child's remaining slots it receives.
    draw_sql = hypergeometric(
        "urn.blocks", "part.blocks", "urn.free", f"{seed}, low, high, part.source"
    )
    left_counts = f"""aggregate(
        parts,
        struct(
            {blocks_before("high")} - {blocks_before("low")} AS blocks,
            {blocks_before("middle")} - {blocks_before("low")} AS free,
            CAST(array() AS array<bigint>) AS lefts),
        (urn, part) -> transform(array({draw_sql}), left -> struct(
            urn.blocks - part.blocks AS blocks, urn.free - left AS free, array_append(urn.lefts, left) AS lefts))[0],
        urn -> urn.lefts)"""
    left_child = build_child_sql("low", "middle", "part.first", "left")
    right_child = build_child_sql(
        "middle", "high", "part.first + left", "part.blocks - left"
    )

    num_partitions = int(totals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for depth in range(1, (num_shards - 1).bit_length() + 1):
        splits = nodes.withColumn(
            "middle", F.expr("int((low + high) DIV 2)")
        ).withColumn("lefts", F.expr(left_counts))
        nodes = splits.selectExpr(
            "tree", "tree_blocks", f"inline(array({left_child}, {right_child}))"
        )
        nodes = nodes.filter("size(parts) > 0")
        if depth % LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(num_partitions, "tree", "low")
    return nodes.selectExpr("low AS shard", "inline(parts)")


def hypergeometric(population: str, successes: str, draws: str, key: str) -> str:
    """Build SQL that samples the number of successes in `draws` from `population`, seeded by a hash of `key`.

    Scans the outcomes within ten standard deviations (plus ten) of the mean, which cover all probability mass
    to double precision. Each weight is derived from the previous one, and weighted reservoir sampling picks one.
    """
    mean = f"({draws} * ({successes} / {population}))"
    radius = f"(10 + 10 * sqrt({mean} * (1 - {successes} / {population}) * (1 - {draws} / {population})))"
    lower_bound = f"({draws} + {successes} - {population})"
    uniform = f"(pmod(xxhash64({key}, k), {SAMPLE_HASH_RANGE}) / {SAMPLE_HASH_RANGE})"
    return f"""aggregate(
        sequence(
            greatest(0L, {lower_bound}, floor({mean} - {radius})), least({successes}, {draws}, ceil({mean} + {radius}))),
        struct(1D AS weight, 0D AS seen, 0L AS kept),
        (walk, k) -> struct(
            walk.weight * ({successes} - k) / (k + 1) * ({draws} - k) / (k + 1 - {lower_bound}) AS weight,
            walk.seen + walk.weight AS seen,
            if({uniform} * (walk.seen + walk.weight) < walk.weight, k, walk.kept) AS kept),
        walk -> walk.kept)"""
