"""Mix the documents of many sources to target weights, in shards that each hold the whole mixture.

Every source is dealt into blocks by a hash of the document keys, and its target says how many of them the mixture
draws. A tree splits these exact numbers among the output shards: at every node a multivariate hypergeometric draw
decides how many blocks of each source go to the left half. Each shard then takes its own blocks of every source in
permuted order and shuffles its documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from commute_rewards.llm.storage import stored
from commute_rewards.llm.text import WORD

BLOCKS = 1024  # of each source, a power of two


def plan_mixture(
    documents: DataFrame, *, text: str = "text", source: str = "source", key: str = "doc_id",
    weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, shard_words: int = 4_000_000, seed: int = 11,
) -> DataFrame:
    """Say for each document how often, and in which shards, the mixture takes it.

    Sources get `weights` by code point order, a null source last, repeating; they share as many words as there are.
    No source is repeated more than `most_repeats` times; what that leaves over is shared by weight among the others.
    Returns key, source, size (words, 0 for a null text), block, source_size, target and shards: one entry for each
    time that the mixture takes the document. Each source's words are within about a block, or one long document,
    of its target. Repeated rows count as documents of their own. The same input gives the same plan.
    """
    sized, placed = _plan(documents, text, source, key, weights, most_repeats, shard_words, seed)
    return (
        sized.alias("d").join(placed.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source"))
                              & (F.col("d.block") == F.col("b.block")))
        .select(F.col("d.key").alias(key), F.col("d.source").alias(source), "size", "d.block",
                "source_size", "target", "shards")
    )


def mix_documents(
    documents: DataFrame, *, text: str = "text", source: str = "source", key: str = "doc_id",
    weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, shard_words: int = 4_000_000, seed: int = 11,
) -> DataFrame:
    """The mixture itself: whole documents with all their columns, repeated as `plan_mixture` says.

    A shard lies in one partition, its documents in random order.
    """
    _, placed = _plan(documents, text, source, key, weights, most_repeats, shard_words, seed)
    names = documents.columns
    rows = documents.select(F.struct(*names).alias("document"), F.col(source).alias("source"), F.col(key).alias("key"),
                            block_of(F.col(key), seed).alias("block"))
    drawn = placed.where(F.size("shards") > 0)
    mixed = rows.alias("d").join(drawn.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source"))
                                 & (F.col("d.block") == F.col("b.block")))
    return (
        mixed.select("document", "key", F.posexplode("shards").alias("copy", "shard"))
        .repartition("shard")
        .sortWithinPartitions("shard", F.xxhash64("key", "copy", F.lit(seed)))
        .select(*[F.col("document")[name].alias(name) for name in names])
    )


def _plan(
    documents: DataFrame, text: str, source: str, key: str, weights: Sequence[float], most_repeats: int,
    shard_words: int, seed: int,
) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and blocks, and for each source and block the shards that take it."""
    sized = documents.select(
        F.col(key).alias("key"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        block_of(F.col(key), seed).alias("block"),
    ).transform(stored)
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("words"))
    sources = blocks.groupBy("source").agg(F.sum("words").alias("source_size"))
    draws = _drawn_blocks(blocks, _targets(sources, weights, most_repeats), most_repeats, seed).transform(stored)
    total = draws.agg(F.sum(F.col("words") * F.col("copies"))).first()[0] or 0
    levels = max(0, math.ceil(math.log2(max(total, 1) / shard_words)))
    return sized, _placed(draws, _split_quotas(draws, levels, seed))


def block_of(key: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(BLOCKS)).cast("int")


def _targets(sources: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Share all words by weight under each source's limit.

    With sources in order of limit per weight, let the first i stop at their limits and the rest share what is left:
    the greatest share per weight that any i gives is the one at which no other source is above its limit.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(place - 1, F.lit(len(weights))) + 1))
    limited = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most_repeats))
    every = Window.partitionBy()
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    return (
        limited.withColumn("share", left / open_weight)
        .withColumn("target", F.least("limit", F.max("share").over(every) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _drawn_blocks(blocks: DataFrame, targets: DataFrame, most_repeats: int, seed: int) -> DataFrame:
    """How many copies of each block come nearest to the target of its source.

    Whole passes over the source come first, then in permuted order every block that still fits, then the one of the
    rest that best fills the gap.
    """
    joined = blocks.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))).select(
        "b.*", "source_size", "target")
    order = F.pmod(F.col("block") * 387 + F.xxhash64("source", F.lit(seed)), F.lit(BLOCKS))
    by_source = Window.partitionBy("source")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = (
        joined.withColumn("position", order).groupBy("source", "source_size", "target")
        .agg(F.array_sort(F.collect_list(F.struct("position", "block", "words"))).alias("blocks"))  # BLOCKS at most
        .withColumn("passes", passes)
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("taken", _fitting("blocks", F.col("rest")))
    )
    filled = (
        sources.select("source", "source_size", "target", "passes", "rest", "taken", F.inline("blocks"))
        .withColumn("fits", F.array_contains("taken.positions", F.col("position").cast("int")))
        .withColumn("gap", F.col("rest") - F.col("taken.words"))
        .withColumn("miss", F.when(~F.col("fits"), F.abs(F.col("words") - F.col("gap"))))
        .withColumn("nearest", F.row_number().over(by_source.orderBy(F.col("miss").asc_nulls_last(), "position")) == 1)
    )
    fills = F.col("fits") | (F.col("nearest") & (F.col("miss") < F.col("gap")))
    copies = F.least(F.col("passes") + F.coalesce(fills, F.lit(False)).cast("int"), F.lit(most_repeats)).cast("int")
    return filled.select("source", "block", "position", "words", "source_size", "target", copies.alias("copies"))


def _fitting(blocks: str, room: Column) -> Column:
    """The positions of the blocks that fit when each is taken that the ones before leave room for, and their words."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.array().cast("array<int>").alias("positions"))
    return F.aggregate(blocks, start, lambda taken, block: F.when(
        taken.words + block.words <= room, F.struct(
            (taken.words + block.words).alias("words"),
            F.concat(taken.positions, F.array(block.position.cast("int"))).alias("positions"))).otherwise(taken))


def _split_quotas(draws: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split each source's number of drawn blocks among 2 ** levels shards: source, shard, quota."""
    quotas = draws.groupBy("source").agg(F.sum("copies").alias("quota"))
    node = quotas.agg(F.array_sort(F.collect_list(F.struct(
        F.col("source").isNull().alias("last"), "source", F.col("quota").cast("long").alias("quota")))).alias("of"))
    node = node.select(F.lit(0).cast("long").alias("shard"), F.col("of.source").alias("sources"),
                       F.col("of.quota").alias("quotas"))
    for level in range(levels):
        left = _let(F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q),
                    lambda total, level=level: _left_half(F.col("quotas"), total, F.col("shard"), level, seed))
        node = node.withColumn("left", left).select("sources", F.explode(F.array(
            F.struct((F.col("shard") * 2).alias("shard"), F.col("left").alias("quotas")),
            F.struct((F.col("shard") * 2 + 1).alias("shard"),
                     F.zip_with("quotas", "left", lambda all_, part: all_ - part).alias("quotas")),
        )).alias("half")).select("half.shard", "sources", "half.quotas").transform(stored)
    return node.select("shard", F.explode(F.arrays_zip("sources", "quotas")).alias("of")).select(
        "shard", F.col("of.sources").alias("source"), F.col("of.quotas").alias("quota"))


def _left_half(quotas: Column, total: Column, shard: Column, level: int, seed: int) -> Column:
    """A multivariate hypergeometric draw of half of all blocks: how many come from each source."""
    start = F.struct(F.array().cast("array<bigint>").alias("left"), total.alias("total"),
                     F.floor(total / 2).alias("room"))

    def take(state: Column, quota: Column) -> Column:
        chance = F.pmod(F.xxhash64(shard, F.lit(level), F.size(state.left), F.lit(seed)), F.lit(1 << 52)) / (1 << 52)
        return _let(_hypergeometric(state.total, quota, state.room, chance), lambda drawn: F.struct(
            F.concat(state.left, F.array(drawn)).alias("left"),
            (state.total - quota).alias("total"), (state.room - drawn).alias("room")))

    return F.aggregate(quotas, start, take, lambda state: state.left)


def _hypergeometric(total: Column, marked: Column, taken: Column, chance: Column) -> Column:
    """How many of `marked` are among `taken` of `total`, by the inverse distribution function.

    Numbers over twelve standard deviations from the mean weigh less than a double can tell.
    """
    mean = taken * marked / F.greatest(total, F.lit(1))
    reach = F.ceil(F.sqrt(mean) * 12 + 12)
    least = F.greatest(F.lit(0), taken + marked - total, F.floor(mean) - reach).cast("long")
    most = F.least(marked, taken, F.floor(mean) + reach).cast("long")

    def likelihood(x: Column) -> Column:
        return -(_ln_factorial(x) + _ln_factorial(marked - x) + _ln_factorial(taken - x)
                 + _ln_factorial(total - marked - taken + x))

    mode = F.least(F.greatest(F.floor((taken + 1) * (marked + 1) / (total + 2)), least), most)
    weights = _let(likelihood(mode), lambda peak: F.transform(
        F.sequence(least, most), lambda x: F.exp(likelihood(x) - peak)))

    def pick(weights: Column) -> Column:
        goal = F.aggregate(weights, F.lit(0.0), lambda a, w: a + w) * chance
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).cast("long").alias("passed"))
        return _let(goal, lambda goal: F.aggregate(weights, start, lambda s, w: F.struct(
            (s["sum"] + w).alias("sum"), (s.passed + (s["sum"] <= goal).cast("long")).alias("passed")),
            lambda s: s.passed))

    return least + _let(weights, pick)


def _ln_factorial(n: Column) -> Column:
    """Exact up to 20, then by Stirling's series."""
    stirling = n * F.ln(n) - n + F.ln(n * 2 * math.pi) / 2 + 1 / (n * 12) - 1 / (n * n * n * 360)
    return F.when(n <= 20, F.ln(F.factorial(n.cast("int")))).otherwise(stirling)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute a value once and use it by name."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _placed(draws: DataFrame, quotas: DataFrame) -> DataFrame:
    """Give each shard its quota of every source's drawn blocks, in permuted order."""
    before = F.sum("quota").over(Window.partitionBy("source").orderBy("shard")) - F.col("quota")
    places = quotas.withColumn("before", before).where("quota > 0").select(
        "source", "shard", F.explode(F.sequence(F.col("before") + 1, F.col("before") + F.col("quota"))).alias("place"))
    copies = draws.select("source", "block", "position", F.explode(F.when(
        F.col("copies") > 0, F.sequence(F.lit(1), "copies"))).alias("copy"))
    numbered = copies.withColumn("place", F.row_number().over(
        Window.partitionBy("source").orderBy("copy", "position")).cast("long"))
    shards = numbered.alias("n").join(places.alias("p"), F.col("n.source").eqNullSafe(F.col("p.source"))
                                      & (F.col("n.place") == F.col("p.place")))
    shards = shards.groupBy("n.source", "n.block").agg(F.array_sort(F.collect_list("p.shard")).alias("shards"))
    return draws.alias("d").join(shards.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
                                 & (F.col("d.block") == F.col("s.block")), "left").select(
        "d.source", "d.block", "source_size", "target",
        F.coalesce("shards", F.array().cast("array<bigint>")).alias("shards"))
