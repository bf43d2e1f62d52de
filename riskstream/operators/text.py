"""Text jobs: word counts, lexicon moderation, and number-line parsing.

All are native expressions (split, explode, regular expressions), usable on a batch or a
stream; the word count's aggregate is partial before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.functions.text import WORD_COUNT_SEPARATORS, unicode_tokens

# Beyond this many words a lexicon is matched with a join instead of an inline literal.
MAX_INLINE_LEXICON = 50_000

# A 64-bit integer token: optional sign and ASCII digits (leading zeros allowed).
INTEGER_TOKEN = r"^[+-]?[0-9]+\z"


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """Count tokens split on space, tab, LF, CR and form feed; case and punctuation are kept.
    Rows sort by the token's UTF-8 bytes (Spark's string order)."""
    tokens = df.select(F.explode(F.split(F.col(col), WORD_COUNT_SEPARATORS)).alias("token"))
    return (
        tokens.filter(F.col("token") != "")
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("token")
    )


def word_count_lines(counts: DataFrame) -> DataFrame:
    """The classic text form of counts: one ``token<TAB>n`` line per token, in order."""
    return counts.select(F.concat_ws("\t", "token", F.col("n").cast("string")).alias("value"))


def lexicon_words(lexicon: DataFrame, max_words: int = MAX_INLINE_LEXICON) -> list[str] | None:
    """The cleaned words as a list when the lexicon is small enough to inline, else None.

    Only ``max_words + 1`` rows are ever fetched, so an oversized lexicon is never collected."""
    words = [r.word for r in lexicon.select("word").limit(max_words + 1).collect()]
    return words if len(words) <= max_words else None


def offends(col: str, words: list[str]):
    """True where a lower-cased Unicode-whitespace token equals a lexicon word."""
    lexicon = F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")
    return F.arrays_overlap(unicode_tokens(F.lower(F.col(col))), lexicon)


def filter_lexicon(df: DataFrame, col: str, lexicon: DataFrame, max_words: int = MAX_INLINE_LEXICON) -> DataFrame:
    """Rows whose text has a whole token in the lexicon, ignoring case; punctuation stays
    attached, so 'moron!' does not match 'moron'. Repeated rows stay repeated.

    A small lexicon is inlined as an array literal, without a join. A large one is matched by the
    line text (in a stream, batch by batch): the distinct lines are split into distinct tokens and
    semi-joined with the lexicon, and the offending texts are semi-joined back, so identical
    lines are decided once and every copy is kept.
    """
    words = lexicon_words(lexicon, max_words)
    if words is not None:
        return df.filter(F.coalesce(offends(col, words), F.lit(False)))
    lines = df.select(F.col(col).alias("_line")).distinct()
    offending = (
        lines.select("_line", F.explode(F.array_distinct(unicode_tokens(F.lower(F.col("_line"))))).alias("word"))
        .join(lexicon.select("word").distinct(), "word", "left_semi")
        .select("_line")
        .distinct()
    )
    return df.join(offending, df[col] == offending["_line"], "left_semi")


def format_alerts(df: DataFrame, col: str = "value") -> DataFrame:
    """``[ALERT] Profanity from <sender>: "<line>"``; the sender is the text before the first
    colon (untrimmed, possibly empty), or 'Unknown' when the line has no colon."""
    line = F.col(col)
    sender = F.when(line.contains(":"), F.substring_index(line, ":", 1)).otherwise(F.lit("Unknown"))
    alert = F.concat(F.lit("[ALERT] Profanity from "), sender, F.lit(': "'), line, F.lit('"'))
    return df.select(alert.alias("alert"))


def explode_squares(df: DataFrame, col: str = "value") -> DataFrame:
    """Each 64-bit integer token of space-separated lines with its exact square.

    Empty tokens and tokens that are not integers in the signed 64-bit range are dropped; the
    rest of their line still counts. Squares are exact as ``decimal(38,0)``."""
    token = F.explode(F.split(F.col(col), " ")).alias("token")
    tokens = df.select(token).filter(F.col("token").rlike(INTEGER_TOKEN))
    value = F.col("token").try_cast("bigint")
    return (
        tokens.select(value.alias("value"))
        .filter(F.col("value").isNotNull())
        .select("value", (F.col("value").cast("decimal(19,0)") * F.col("value").cast("decimal(19,0)")).cast("decimal(38,0)").alias("square"))
    )
