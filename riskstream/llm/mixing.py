"""Mixing the sources of a corpus to target weights.

Each source gets a share of all words and meets it by whole passes over its documents plus part of
one more. Its documents are dealt by hash into blocks, so a pass is a random order of blocks, and a
part of a pass is the first blocks and, from the next one, the documents that still fit.

All blocks drawn are then split among the output shards along a binary tree. A node draws, without
replacement, the blocks of its left half from those it has; the numbers per source that fall to a
side thus follow a multivariate hypergeometric distribution, every block goes to exactly one shard,
and shards have equally many blocks, give or take one per level. Documents are shuffled within
their shard.

Only tables with a row per source or per block pass through windows; documents are read in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskstream.llm.storage import Workspace

#: Documents of a source that share a block, on average.
BLOCK_DOCS = 1024
MAX_PASSES = 3


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source, source_size, docs, target`` from ``source, source_size, docs``.

    Sources by code point, null last, take the weights in turn and share the sum of all sizes by
    them. A target stops at ``MAX_PASSES`` times its source's size, and what that leaves goes to the
    others by weight: every target is the same level times its weight, or its limit if that is less.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(in_order) - 1) % len(weights) + 1
    weight = F.element_at(F.array(*map(F.lit, weights)), turn.cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * MAX_PASSES)
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    stopped = limited.withColumn(
        "stopped", F.col("limit") / F.col("weight") <= left / F.sum("weight").over(onwards)
    )
    free = F.sum("source_size").over(everywhere) - F.sum(F.when(F.col("stopped"), F.col("limit")).otherwise(0)).over(everywhere)
    level = F.try_divide(free, F.sum(F.when(F.col("stopped"), 0).otherwise(F.col("weight"))).over(everywhere))
    target = F.when(F.col("stopped"), F.col("limit")).otherwise(F.col("weight") * level).cast("double")
    return stopped.select("source", "source_size", "docs", target.alias("target"))


def split_among_shards(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """``draws`` (``source, block, pass``) with the shard of each, from the splitting tree."""
    node = draws.withColumn("shard", F.lit(0)).withColumn("width", F.lit(shards))
    for level in range((shards - 1).bit_length()):
        order = F.xxhash64(F.lit(seed), F.lit(level), "source", "block", "pass")
        blocks = Window.partitionBy("shard")
        half = F.floor(F.col("width") / 2).cast("int")
        share = F.round(F.count("*").over(blocks) * half / F.col("width"))
        left = F.row_number().over(blocks.orderBy(order, "source", "block", "pass")) <= share
        node = node.select(
            "source",
            "block",
            "pass",
            F.when(left, F.col("shard")).otherwise(F.col("shard") + half).alias("shard"),
            F.when(left, half).otherwise(F.col("width") - half).alias("width"),
        )
    return node.drop("width")


def mix_sources(docs: DataFrame, size: Column, shards: int = 16, seed: int = 17) -> DataFrame:
    """``docs`` with a column ``mix``: ``size`` and ``source_size`` in words, the source's
    ``target``, and ``draws``, an array with the pass and the shard of each time that the mix takes
    the document, at most ``MAX_PASSES``.

    The words taken of a source miss its target by less than the smallest document left out of its
    last block. Documents without words are taken in the passes over their block. Rows that share a
    ``doc_id`` are taken together; null sources are a source of their own, null ids one document of
    it. A column named ``mix`` is replaced.
    """
    work = Workspace(docs.sparkSession, "mix")
    sized = work.store(docs.select("doc_id", "source", size.cast("bigint").alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    targets = work.store(source_targets(sources))

    passes = F.least(F.lit(MAX_PASSES), F.floor(F.try_divide("target", "source_size")))
    plan = targets.select(
        F.col("source").alias("_source"),
        "source_size",
        "target",
        F.ceil(F.col("docs") / BLOCK_DOCS).alias("blocks"),
        F.coalesce(passes, F.lit(0)).cast("int").alias("passes"),
    )
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("blocks")).alias("block")
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").select("*", block)

    ahead = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("source", "source_size", "target", "passes", "block").agg(F.sum("size").alias("words"))
    room = F.col("target") - F.col("passes") * F.col("source_size") - F.coalesce(F.sum("words").over(ahead), F.lit(0))
    blocks = work.store(blocks.withColumn("room", room).withColumn("partly", F.expr("room > 0 and room < words")))

    last = F.when(F.col("room") > 0, F.col("passes") + 1).otherwise(F.col("passes"))
    draws = blocks.where(last > 0).select("source", "block", F.explode(F.sequence(F.lit(1), last)).alias("pass"))
    drawn = split_among_shards(draws, shards, seed).groupBy("source", "block")
    drawn = drawn.agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("_draws"))
    drawn = drawn.select(F.col("source").alias("_drawn_source"), F.col("block").alias("_drawn_block"), "_draws")
    partly = blocks.where("partly").select(F.col("source").alias("_source"), F.col("block").alias("_block"), "room")
    fitting = _fitting_documents(placed, partly, seed)

    plan = plan.select("_source", F.struct("source_size", "target", "passes", "blocks").alias("_plan"))
    joined = docs.join(plan, docs.source.eqNullSafe(F.col("_source")))
    place = F.pmod(F.xxhash64(F.lit(seed), docs.doc_id), F.col("_plan.blocks"))
    same_block = F.col("_source").eqNullSafe(F.col("_drawn_source")) & (place == F.col("_drawn_block"))
    same_doc = docs.source.eqNullSafe(F.col("_fit_source")) & docs.doc_id.eqNullSafe(F.col("_fit_id"))
    joined = joined.join(drawn, same_block, "left").join(fitting, same_doc, "left")
    taken = F.filter("_draws", lambda d: (d["pass"] <= F.col("_plan.passes")) | F.coalesce("_fits", F.lit(True)))
    mix = F.struct(
        size.cast("bigint").alias("size"),
        F.col("_plan.source_size").alias("source_size"),
        F.col("_plan.target").alias("target"),
        F.coalesce(taken, F.array()).alias("draws"),
    )
    return joined.select(*[docs[c] for c in docs.columns if c != "mix"], mix.alias("mix"))


def _fitting_documents(placed: DataFrame, partly: DataFrame, seed: int) -> DataFrame:
    """Which documents of the partly taken blocks are taken: in random order, all that still fit
    into the room left. There is one such block per source at most."""
    same_block = F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    docs = placed.join(partly, same_block).groupBy("source", "room", "doc_id").agg(F.sum("size").alias("size"))
    entry = F.struct(F.xxhash64(F.lit(seed + 1), "doc_id").alias("order"), "doc_id", "size")
    listed = docs.groupBy("source", "room").agg(F.sort_array(F.collect_list(entry)).alias("docs"))
    chosen = F.expr("""
        aggregate(docs, named_struct('room', room, 'fits', cast(array() as array<boolean>)), (done, d) ->
            if(d.size <= done.room,
               named_struct('room', done.room - d.size, 'fits', concat(done.fits, array(true))),
               named_struct('room', done.room, 'fits', concat(done.fits, array(false)))), done -> done.fits)""")
    pairs = listed.select("source", F.explode(F.arrays_zip("docs.doc_id", chosen.alias("fits"))).alias("d"))
    return pairs.select(F.col("source").alias("_fit_source"), F.col("d.doc_id").alias("_fit_id"), F.col("d.fits").alias("_fits"))


def mixed_documents(docs: DataFrame, size: Column, shards: int = 16, seed: int = 17) -> DataFrame:
    """The mix itself: a row of ``docs`` for each time that it is taken, shard by shard and in
    random order within a shard. A large shard takes several partitions, which follow each other."""
    packed = docs.select("doc_id", "source", size.cast("bigint").alias("size"), F.struct("*").alias("document"))
    draws = mix_sources(packed, F.col("size"), shards, seed).withColumn("mix", F.explode("mix.draws"))
    order = F.xxhash64(F.lit(seed + 2), "doc_id", "mix.pass")
    return draws.repartitionByRange("mix.shard", order).sortWithinPartitions("mix.shard", order).select("document.*")
