"""From raw documents to training tokens, in five stages.

Toxic documents go, one document of each group of near duplicates stays, passages that repeat
across documents are cut out, sources are mixed to their target weights, and what the mix takes is
encoded. Every stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm import mixing, passages, simhash, tokenize, toxicity
from riskstream.llm.storage import Workspace
from riskstream.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that a model trained on the folder's labels does not find toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group whose fingerprints of three-word shingles
    are linked by differences of at most two bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without the passages of 50 bytes that a document with a smaller id has too."""
    return passages.without_repeats(docs, length=50)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of its source takes it, shuffled within 16 shards."""
    return mixing.mixed_documents(docs, mixing.word_count(F.col("text")), shards=16)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document and the text that they decode to."""
    return tokenize.encode_documents(docs, tokenize.byte_bpe_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    work = Workspace(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, data_dir))
    return docs
