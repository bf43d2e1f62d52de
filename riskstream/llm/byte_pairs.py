"""Byte-level BPE from a local file of ranks: whole texts to token ids, and ids back to bytes.

The encoder first splits a text by a pattern, by backtracking, which fails on very long runs of white
space and needs memory for all that it is given at once. Long texts are therefore cut beforehand,
only where a match of the pattern ends whatever stands around it:

- between a visible character and white space, since no match has white space after its start;
- before the last white space of a run, since that one goes with what follows or stands alone.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's training split texts before it merged bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are cut into parts of about this many characters.
PART_CHARS = 1 << 16
#: Longer runs of white space are parts of their own.
RUN_CHARS = 1 << 12

# White space as the pattern's \s has it; Python's \s also takes some control characters.
_WHITE = r"\t-\r \x85\xa0  -     　"
_BOUNDARY = re.compile(rf"(?<=[^{_WHITE}])(?=[{_WHITE}])|(?<=[{_WHITE}])(?=[{_WHITE}][^{_WHITE}])")
_LONG_RUN = re.compile(rf"[{_WHITE}]{{{RUN_CHARS},}}(?![^{_WHITE}])")


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` in parts that can be encoded one by one: about ``size`` characters, more where no safe
    boundary follows, or one long run of white space."""
    at = 0
    for run in _LONG_RUN.finditer(text):
        yield from _even_parts(text, at, run.start(), size)
        yield run[0]
        at = run.end()
    yield from _even_parts(text, at, len(text), size)


def _even_parts(text: str, start: int, end: int, size: int) -> Iterator[str]:
    while start < end:
        cut = _BOUNDARY.search(text, start + size, end) if start + size < end else None
        stop = cut.start() if cut else end
        yield text[start:stop]
        start = stop


class BytePairs:
    """The encoder of one rank file, with lines of a base64 token and its rank."""

    def __init__(self, rank_file: str):
        from tiktoken import Encoding

        with open(rank_file, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.words = Encoding("words", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.runs = Encoding("runs", pat_str=r"\s+", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) <= PART_CHARS:
            return self.words.encode_ordinary(text)
        ids = []
        for part in safe_parts(text):
            white = len(part) >= RUN_CHARS and _LONG_RUN.fullmatch(part)
            ids += (self.runs if white else self.words).encode_ordinary(part)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of all ids in turn; they need not be valid UTF-8."""
        return self.words.decode_bytes(ids)


@lru_cache(maxsize=2)
def byte_pairs(rank_file: str) -> BytePairs:
    """One encoder per Python worker and file."""
    return BytePairs(rank_file)


def rank_file(folder: str | None = None) -> str:
    """The ranks of the byte-level vocabulary in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _encoded(docs: DataFrame, ranks: str, columns: dict, schema: str) -> DataFrame:
    """``columns`` of every row of ``docs``, each made from the ids and the decoded bytes of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs(ranks)
        for batch in batches:
            # Few texts at a time, so that a task holds few lists of ids.
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                made = {name: [] for name in columns}
                for text in part.column(1):
                    ids = encoder.encode(text.as_py())
                    decoded = encoder.decode(ids)
                    for name, (of, _) in columns.items():
                        made[name].append(of(ids, decoded))
                arrays = [pa.array(made[name], kind) for name, (_, kind) in columns.items()]
                yield pa.record_batch([part.column(0), *arrays], names=["doc_id", *columns])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")))
    return texts.mapInArrow(run, f"doc_id bigint, {schema}")


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, token_ids, decoded`` for every row of ``docs``: the ids of the whole text, without
    special tokens, and the bytes that they decode to. A null text counts as empty and has no ids;
    repeated rows are repeated; other columns are not read. ``ranks`` must exist on every executor."""
    columns = {
        "token_ids": (lambda ids, decoded: np.array(ids, np.int32), pa.list_(pa.int32())),
        "decoded": (lambda ids, decoded: decoded, pa.binary()),
    }
    return _encoded(docs, ranks, columns, "token_ids array<int>, decoded binary")


def text_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of ``docs``: the encoding of
    ``encode_texts`` as digests of its ids, as little-endian unsigned 32-bit integers, and of the
    decoded bytes."""
    columns = {
        "n_tokens": (lambda ids, decoded: len(ids), pa.int64()),
        "ids_sha256": (lambda ids, decoded: sha256(np.array(ids, "<u4").tobytes()).hexdigest(), pa.string()),
        "decoded_sha256": (lambda ids, decoded: sha256(decoded).hexdigest(), pa.string()),
    }
    return _encoded(docs, ranks, columns, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")
