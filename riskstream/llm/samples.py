"""Bounded samples of documents to train on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(ids: DataFrame, count: int) -> DataFrame:
    """Up to ``count`` rows of ``ids``, the first in hash order of their ``doc_id``. Rows whose hash is
    certain to come later are left out first, so that tasks send the driver little more than
    ``count`` rows between them, however many they are."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    share = min(1.0, (2 * count + 100) / max(ids.count(), 1))
    return ids.where(place <= int(share * (1 << 40))).orderBy(place, "doc_id").limit(count)


def sampled_texts(docs: DataFrame, ids: DataFrame, max_chars: int) -> DataFrame:
    """The rows of ``ids``, a bounded sample, with the texts of ``docs`` of at most ``max_chars``."""
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").where(F.length("text") <= max_chars)
