"""Byte-pair encoding and decoding of whole texts that encodes shared passages once.

A rolling hash cuts every text into chunks at places that its content decides, so a passage that
many documents share falls into the same chunks in each of them. A chunk is encoded when it is
first met and then reused. Around the cut between two chunks the encodings of both may be wrong,
since a cut can fall into a word; the text from the last place where the left one is certain to
the first place where the right one is gets encoded again.

Such a place is a single space between two visible characters: the tokenizer always starts a new
word there, whatever stands before or after. A join without one nearby grows until it has one.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 16
CHUNK_CHARS = 512
#: Words and chunks remembered by one Python worker before it starts afresh.
REMEMBERED_WORDS = 500_000
REMEMBERED_CHUNKS = 20_000
#: Longer pieces, as scripts without spaces have, are not remembered, which bounds the memory in bytes.
LONGEST_WORD = 128

_WORD_START = re.compile(r"(?<=\S)(?= \S)")
_LATIN = re.compile(r"[\x20-\x7e\xc0-\u024f]*")
#: How byte-level tokenizers split a text into words before they merge bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoded(NamedTuple):
    """Ids of a piece of text as decimal digits joined by commas, their number, and the text
    that they decode to."""

    count: int
    ids: str
    text: str


def chunks(text: str) -> list[str]:
    """Cut after every window of characters whose hash is a multiple of the chunk length."""
    if len(text) <= WINDOW:
        return [text]
    hashes = np.frombuffer(text.encode("utf-32-le"), np.uint32) * np.uint32(0x9E3779B1)
    width = 1
    while width < WINDOW:
        hashes = (hashes[:-width] * np.uint32(0x85EBCA6B) + 1) ^ hashes[width:]
        width *= 2
    hashes ^= hashes >> np.uint32(15)
    edges = [0, *(np.flatnonzero(hashes % np.uint32(CHUNK_CHARS) == 0) + WINDOW).tolist()]
    if edges[-1] < len(text):
        edges.append(len(text))
    return [text[a:b] for a, b in zip(edges, edges[1:], strict=False)]


class ChunkEncoder:
    """Encodes texts with one byte-level tokenizer file, as the tokenizer itself would encode
    them whole. Words in Latin letters, digits and ASCII signs go to a second, faster encoder of
    the same vocabulary; both split such words alike, whatever Unicode version they follow."""

    def __init__(self, tokenizer_file: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        byte_of = _byte_alphabet(sorted(pre_tokenizers.ByteLevel.alphabet()))
        ranks = {bytes(map(byte_of.get, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
        self.latin = Encoding("latin", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.words: dict[str, Encoded] = {}
        self.chunks: dict[str, tuple[str, Encoded | None, str]] = {}

    def _piece(self, text: str) -> Encoded:
        """The encoding of a text that starts and ends where words do."""
        return self.words.get(text) or self._new_piece(text)

    def _new_piece(self, text: str) -> Encoded:
        if _LATIN.fullmatch(text):
            ids = self.latin.encode_ordinary(text) if "<" not in text else self.latin.encode(text, allowed_special="all")
            decoded = self.latin.decode(ids)
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            decoded = self.tokenizer.decode(ids, skip_special_tokens=False)
        # Nearly always the same text; one copy of it is enough.
        decoded = text if decoded == text else decoded
        found = Encoded(len(ids), ",".join(map(str, ids)), decoded)
        if len(text) <= LONGEST_WORD:
            if len(self.words) >= REMEMBERED_WORDS:
                self.words.clear()
            self.words[text] = found
        return found

    def _chunk(self, text: str) -> tuple[str, Encoded | None, str]:
        """What precedes the first certain word start, the encoding up to the last, and the rest;
        without two such places the whole chunk is left to its joins."""
        found = self.chunks.get(text)
        if found is None:
            head, *middle = _WORD_START.split(text)
            if len(middle) < 2:
                found = text, None, ""
            else:
                tail = middle.pop()
                known = map(self.words.get, middle)
                found = head, _joined([e or self._new_piece(w) for e, w in zip(known, middle, strict=True)]), tail
            if len(text) <= 16 * CHUNK_CHARS:
                if len(self.chunks) >= REMEMBERED_CHUNKS:
                    self.chunks.clear()
                self.chunks[text] = found
        return found

    def encode(self, text: str) -> Encoded:
        if not text:
            return Encoded(0, "", "")
        parts, open_text = [], []
        for chunk in chunks(text):
            head, middle, tail = self._chunk(chunk)
            open_text.append(head)
            if middle is not None:
                parts += [self._piece("".join(open_text)), middle] if any(open_text) else [middle]
                open_text = [tail]
        if any(open_text):
            parts.append(self._piece("".join(open_text)))
        return _joined(parts)


def _byte_alphabet(alphabet: list[str]) -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: printable Latin-1 signs stand
    for themselves, the others, in order, for the remaining bytes."""
    own = {sign: ord(sign) for sign in alphabet if ord(sign) < 256}
    rest = (b for b in range(256) if b not in set(own.values()))
    return own | dict(zip((sign for sign in alphabet if ord(sign) >= 256), rest, strict=True))


def _joined(parts: list[Encoded]) -> Encoded:
    counts, ids, texts = zip(*parts, strict=True)
    return Encoded(sum(counts), ",".join(ids), "".join(texts))


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> ChunkEncoder:
    """One encoder per Python worker, so that its memory serves all tasks of that worker."""
    return ChunkEncoder(tokenizer_file)


def byte_bpe_file(folder: str | None = None) -> str:
    """The byte-level vocabulary of 50,257 entries in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, token_ids, decoded`` for every row of ``docs``: the ids of the whole text and
    what they decode to. A null text counts as empty and has no ids; repeated rows are repeated;
    other columns are not read. ``tokenizer_file`` must exist on every executor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _encoded(batches, tokenizer_file):
            tokens = [np.fromstring(e.ids, np.int32, sep=",") for e in found]
            yield pa.record_batch(
                [ids, pa.array(tokens, pa.list_(pa.int32())), pa.array([e.text for e in found])],
                names=["doc_id", "token_ids", "decoded"],
            )

    return _texts(docs).mapInArrow(run, "doc_id bigint, token_ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of ``docs``: the encoding of
    ``encode_documents`` as digests of its comma-joined decimal ids and of the decoded text, to
    compare corpora or reruns without moving the tokens."""
    from hashlib import sha256

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _encoded(batches, tokenizer_file):
            columns = [
                ids,
                pa.array([e.count for e in found], pa.int64()),
                pa.array([sha256(e.ids.encode()).hexdigest() for e in found]),
                pa.array([sha256(e.text.encode()).hexdigest() for e in found]),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(docs).mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")))


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[tuple[pa.Array, list[Encoded]]]:
    """Encodings in slices of a few hundred documents, which bounds the memory of a task."""
    encoder = _encoder(tokenizer_file)
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield part.column(0), [encoder.encode(text.as_py()) for text in part.column(1)]
