"""Mixing sources to target weights, in blocks of equally many words.

1. The budget is shared by weight, and what a source cannot supply is shared again among the others.
2. Sainte-Laguë's highest quotients turn those targets into whole blocks per source, and each source's
   blocks into a whole quota for each of its shards.
3. A shard's documents, in seeded order, form a ring of words that is cut into blocks. The quota is filled
   with consecutive blocks from a seeded first one, so no word is taken again before all have been taken,
   and at most two documents of a shard are cut.

A source has as many shards as its size needs, so no window holds more documents than one shard, however
large the source. Steps 1 and 2 work on one row per source or shard. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    ceil,
    coalesce,
    col,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from trailhouse.llm.apportionment import apportion
from trailhouse.llm.columns import BLANK, WORD_PATTERN, word_count
from trailhouse.operators.joins import Lookup, lookup_join
from trailhouse.session import stage_as_parquet


@dataclass(frozen=True)
class MixConfig:
    """What to mix.

    ``weights`` maps sources to weights, with 0 for those that it leaves out; or it is a list that is dealt,
    repeating, to the sources in code point order, null last. The mix has ``budget`` times the words of the
    corpus, and takes no word more than ``max_epochs`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 32
    shard_words: int = 1_000_000
    seed: int = 0


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its ``size`` in words, and how many the mix has ``taken``, repeats counted.

    Also its ``source`` with that one's ``source_size`` and ``target``, its ``shard`` with the ``shard_quota`` in
    blocks, and the ``slices`` taken: each a ``first`` word, from 0, and a number of ``words``.

    Null is a source like any other. A text without words is never taken. Repeated rows are separate
    documents. The result depends on the seed, but not on the order or partitioning of the input.
    """
    taken = aggregate(
        "slices", lit(0).cast("long"), lambda total, piece: total + piece.words
    )
    return _assign_slices(docs, struct("doc_id"), recipe).select(
        *("row.doc_id", "size", "source_size", "target", taken.alias("taken")),
        *(col("source.name").alias("source"), "shard", "shard_quota", "slices"),
    )


def mix_documents(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The mix itself: a row of ``docs`` for each slice of ``plan_mix``, with the slice as its ``text``."""
    pieces = _assign_slices(docs, struct("*"), recipe).select(
        "row", "size", inline("slices")
    )
    spaced_words = regexp_extract_all("row.text", lit(f"{WORD_PATTERN}{BLANK}*"), 0)
    part = array_join(
        F.slice(spaced_words, (col("first") + 1).cast("int"), col("words").cast("int")),
        "",
    )
    text = when(col("words") == col("size"), col("row.text")).otherwise(part)
    return pieces.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _assign_slices(docs: DataFrame, row: Column, recipe: MixConfig) -> DataFrame:
    # As a struct, a null source sorts last and equals itself in joins.
    source = struct(isnull("source").alias("is_null"), col("source").alias("name"))
    draw = xxhash64(lit(recipe.seed), "doc_id", "text")
    sized = docs.select(
        row.alias("row"),
        source.alias("source"),
        draw.alias("draw"),
        word_count("text").alias("size"),
    )
    sizes = stage_as_parquet(sized.drop("row"), "document-sizes")
    sources = Lookup.of(_compute_source_quotas(sizes, recipe))

    def with_shard(rows: DataFrame) -> DataFrame:
        shards = greatest(ceil(col("source_size") / recipe.shard_words), lit(1))
        return sources.join_to(rows, ["source"]).withColumn(
            "shard", pmod("draw", shards)
        )

    shards = (
        with_shard(sizes)
        .groupBy("source", "source_quota", "shard")
        .agg(F.sum("size").alias("shard_size"))
    )
    quotas = apportion(shards, "shard", "shard_size", "source_quota", within=["source"])
    quotas = quotas.select(
        "source", "shard", "shard_size", col("seats").alias("shard_quota")
    )

    ring = (
        Window.partitionBy("source", "shard")
        .orderBy("draw", "row.doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = lookup_join(with_shard(sized), quotas, ["source", "shard"])
    return placed.withColumn(
        "offset", F.sum("size").over(ring) - col("size")
    ).withColumn("slices", _document_slices(recipe))


def _compute_source_quotas(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per source: its size, its target in words and its quota in blocks."""
    everyone = Window.partitionBy()
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", _source_weight(recipe))
    )
    supply = when(col("weight") > 0, col("source_size") * recipe.max_epochs).otherwise(
        0
    )

    # Sources run out in this order. Had all before one run out, the rest would get ``level`` words per unit of
    # weight. That rises for as long as the premise holds and falls afterwards, so its peak is the true level.
    by_scarcity = Window.orderBy(try_divide(supply, "weight"), "source")
    used_up = F.sum(supply).over(by_scarcity) - supply
    weight_left = (
        F.sum("weight").over(everyone)
        - F.sum("weight").over(by_scarcity)
        + col("weight")
    )
    level = try_divide(
        recipe.budget * F.sum("source_size").over(everyone) - used_up, weight_left
    )
    targets = (
        sources.withColumn("level", level)
        .withColumn(
            "target",
            least(supply.cast("double"), col("weight") * F.max("level").over(everyone)),
        )
        .withColumn(
            "blocks",
            F.round(F.sum("target").over(everyone) / recipe.block_words).cast("long"),
        )
    )
    quotas = apportion(targets, "source", "target", "blocks")
    return quotas.select(
        "source", "source_size", "target", col("seats").alias("source_quota")
    )


def _source_weight(recipe: MixConfig) -> Column:
    if isinstance(recipe.weights, Mapping):
        name = col("source.name")
        named = (
            when(name.eqNullSafe(source), float(weight))
            for source, weight in recipe.weights.items()
        )
        return coalesce(*named, lit(0.0))
    turn = (row_number().over(Window.orderBy("source")) - 1) % len(recipe.weights)
    return lit([float(weight) for weight in recipe.weights])[turn]


def _document_slices(recipe: MixConfig) -> Column:
    """What the shard's selected blocks cover of a document, on each lap around the ring."""
    blocks = greatest(ceil(col("shard_size") / recipe.block_words), lit(1))
    start = (
        pmod(xxhash64(lit(recipe.seed), "source", "shard"), blocks) * recipe.block_words
    )
    end = start + least(
        col("shard_quota") * recipe.block_words, col("shard_size") * recipe.max_epochs
    )

    def covered(lap: Column) -> Column:
        origin = col("offset") + lap * col("shard_size")
        first = greatest(start - origin, lit(0))
        return struct(
            first.alias("first"), (least(end - origin, "size") - first).alias("words")
        )

    laps = sequence(lit(0), lit(recipe.max_epochs))
    return F.filter(transform(laps, covered), lambda piece: piece.words > 0)
