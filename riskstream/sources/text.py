"""Text inputs: folders of text files and word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.functions.text import is_blank, strip_unicode


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` as ``value string`` (XML is plain text here)."""
    return spark.read.option("recursiveFileLookup", "true").text(path)


def clean_lexicon(words: DataFrame, col: str = "word") -> DataFrame:
    """A word list trimmed of Unicode white space, lower-cased, without blanks or repeats."""
    w = F.lower(strip_unicode(F.col(col)))
    return words.select(w.alias("word")).filter(~is_blank(F.col("word"))).distinct()


def load_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """A word list file, one word per line, cleaned as in :func:`clean_lexicon`."""
    return clean_lexicon(spark.read.text(path), "value")
