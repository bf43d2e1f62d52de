"""Near-duplicate documents by SimHash fingerprints joined on shared blocks of bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.llm.components import connected_components
from riskstream.llm.storage import Workspace

#: Fingerprints that share a block key are compared pair by pair up to this many; the members of
#: fuller keys are linked through the fingerprints that lie between them, which is as exact.
PAIRWISE_BLOCK = 64

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of one text: a bit is set if over half the shingle hashes set it.

    Words are runs without ASCII white space, A-Z lower-cased; a text with fewer words than a
    shingle is one shingle, a text without words has fingerprint 0.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False)
    shingles = map(b" ".join, runs) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), dtype=">u8")
    by_byte = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE
    return int.from_bytes(np.packbits(2 * counts.ravel() > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed bigint) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), shingle_words, seed) for text in batch.column(1)]
            signed = np.array(bits, dtype=np.uint64).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(signed)], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint"
    )


def near_links(prints: DataFrame, max_bits: int, work: Workspace) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at most ``max_bits`` apart.

    The 64 bits are cut into ``max_bits + 2`` blocks. Two close fingerprints agree on at least
    two blocks, so every pair of blocks makes a join key; joined pairs are kept if their Hamming
    distance is small enough. A key with many fingerprints is not paired up: its members are
    grouped by the fingerprints half-way between them, and each is linked to the smallest of the
    group after the same distance check.
    """
    blocks = max_bits + 2
    edge = [64 * i // blocks for i in range(blocks + 1)]
    mask = [((1 << edge[i + 1]) - (1 << edge[i])) for i in range(blocks)]
    keys = [
        F.struct(F.lit(k).alias("part"), F.col("fp").bitwiseAND(F.lit(_signed(mask[i] | mask[j])).cast("bigint")).alias("bits"))
        for k, (i, j) in enumerate(combinations(range(blocks), 2))
    ]
    keyed = prints.select("fp", F.explode(F.array(*keys)).alias("key")).select("fp", "key.part", "key.bits")
    sizes = keyed.groupBy("part", "bits").agg(F.count("*").alias("size")).where("size > 1")
    shared = work.store(keyed.join(sizes, ["part", "bits"]))

    few = shared.where(F.col("size") <= PAIRWISE_BLOCK)
    close = F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_bits
    pairs = few.alias("x").join(
        few.alias("y"),
        (F.col("x.part") == F.col("y.part")) & (F.col("x.bits") == F.col("y.bits")) & (F.col("x.fp") < F.col("y.fp")) & close,
    )
    crowded = shared.where(F.col("size") > PAIRWISE_BLOCK).select("fp").distinct()
    return pairs.select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b")).union(_links_by_midpoint(crowded, max_bits))


def _links_by_midpoint(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints that share a midpoint: a value that differs from each of them in
    at most half of ``max_bits`` bits. Two that share one are close, and two that are close share
    one; so linking each to the smallest at its midpoint connects the same groups."""
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    spread = prints.select("fp", F.explode(F.array(*(F.lit(_signed(x)).cast("bigint") for x in flips))).alias("flip"))
    spread = spread.select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"))
    first = spread.groupBy("middle").agg(F.min("fp").alias("first"))
    linked = spread.join(first, "middle").where("fp <> first")
    return linked.select(F.col("first").alias("a"), F.col("fp").alias("b")).distinct()


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def group_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, seed: int = 42) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document that has a ``doc_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits (an even
    number); a component is the smallest ``doc_id`` reachable over links. Equal fingerprints are
    one node of the graph, so a group of copies of any size adds no pairs. Null and empty texts
    have fingerprint 0 and are linked like any other; repeated ids give repeated rows; rows
    without an id are left out; other columns are not read.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    work = Workspace(docs.sparkSession, "simhash")
    prints = work.store(with_fingerprints(docs.where("doc_id is not null"), shingle_words, seed))
    distinct = work.store(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first_id")))
    parts = connected_components(near_links(distinct, max_bits, work), work)
    members = distinct.join(parts, distinct.fp == parts.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select("fp", "component_id")
    return prints.join(named, prints.fingerprint == named.fp).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest id.
    Rows without an id are kept, since nothing can tell them apart."""
    groups = group_near_duplicates(docs, shingle_words, max_bits)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
