"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm import (
    alignment,
    byte_pairs,
    infill,
    licences,
    mixing,
    passages,
    quality,
    sharding,
    simhash,
    tokenize,
    toxicity,
    vectors,
)
from riskstream.llm.storage import Workspace
from riskstream.sources.tables import read_table, spread

HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether it and its source pass the quality rules."""
    return quality.judge_documents(read_table(spark, data_dir, "documents"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes. Copies of a text are neighbours, so
    that no more of such groups are divided than there are cuts."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return sharding.shard_by_bytes(docs, F.col("size"), ["text_crc32", "doc_id"], 16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "place.shard",
        "place.slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links to near duplicates of the same label, its group, and whether it is the
    one of the group to keep."""
    groups = vectors.group_near_vectors(read_table(spark, data_dir, "embeddings"))
    return groups.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, from a model that never saw the labels of the fifth of the
    documents that is held out to measure it."""
    docs = read_table(spark, data_dir, "documents")
    known = read_table(spark, data_dir, "labels").where(f"not ({HELD_OUT})")
    model = toxicity.fit_toxicity(docs, known)
    scored = docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph of the documents that holds a licence notice, with its family."""
    docs = read_table(spark, data_dir, "documents")
    return licences.find_licences(docs, licences.fit_licences(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of 50 bytes of documents with smaller ids, and
    the digest of what is left."""
    removed = "aggregate(zip_with(repeats.ends, repeats.starts, (b, a) -> b - a), 0L, (total, n) -> total + n)"
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return passages.remove_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.expr(removed).alias("n_removed"),
        F.size("repeats.starts").cast("bigint").alias("n_spans"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of all sources takes of every document."""
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    sized = Workspace(spark, "words").store(sized)
    return mixing.mix_sources(sized, F.col("words")).select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.col("mix.size") * F.size("mix.draws")).alias("taken"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of byte-level BPE tokens, with digests of its ids and of the text
    that they decode to."""
    return tokenize.encoding_digests(read_table(spark, data_dir, "documents"), tokenize.byte_bpe_file())


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the SentencePiece vocabulary share every document."""
    docs = spread(read_table(spark, data_dir, "documents"))
    return alignment.align_tokenizers(docs, byte_pairs.rank_file(), alignment.piece_file())


def infill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fill-in-the-middle form and cuts, with digests of the transformed text and of
    the text restored from it."""
    frames = Workspace(spark, "frames").store(infill.text_frames(spread(read_table(spark, data_dir, "documents"))))
    return infill.infill_digests(infill.planned_cuts(frames))


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens by the byte-level ranks, with digests of its ids and of the
    bytes that they decode to."""
    return byte_pairs.text_digests(spread(read_table(spark, data_dir, "documents")), byte_pairs.rank_file())
