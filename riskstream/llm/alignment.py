"""How the tokens of two tokenizers lie over each other in the same texts.

Both tokenizers encode every whole text. Their tokens are then cut into windows at anchors: places
where a token of each ends and the next token of each starts with a space. Most windows are single
words, and many repeat, so each distinct window of a block of texts is aligned once, under its tuple
of token ids, and counted as often as it occurs.

Inside a window, every stretch between neighbouring token ends, of either side, lies in exactly one
token of each: it is one link. Places where tokens of both sides end cut a window into groups.

Links are counted over the corpus by pairs of ids. A task sends the pairs of a block, not those of
its texts, and gets their counts back in the same order; the texts stay in the block as numbers of
windows.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.llm.byte_pairs import byte_pairs
from riskstream.llm.storage import Workspace

#: Texts are aligned together up to about this many characters.
BLOCK_CHARS = 1 << 22

_SPACE = re.compile(r"(?<=\S) (?=\S)")
_ENDS_A, _ENDS_B, _WORD_A, _WORD_B = 1, 2, 4, 8
_SECOND = 1 << 24  # added to the ids of the second tokenizer where both share an array


class TokenizerPair:
    """Both tokenizers, with the bytes and the printed id of each of their tokens."""

    def __init__(self, rank_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor

        self.first = byte_pairs(rank_file)
        self.second = SentencePieceProcessor(model_file=piece_file)
        first = {rank: token for token, rank in self.first.ranks.items()}
        self.tokens = [
            [first.get(i, b"") for i in range(max(first) + 1)],
            [self._piece_bytes(i) for i in range(self.second.get_piece_size())],
        ]
        self.sizes = [np.array([len(t) for t in tokens], np.int32) for tokens in self.tokens]
        self.spaced = [np.array([t[:1] == b" " for t in tokens]) for tokens in self.tokens]
        # Each id as it is printed inside a group of either tokenizer, and at its end.
        self.printed = [
            f"{i}{mark}".encode()
            for tokens, marks in zip(self.tokens, (",|", ",;"), strict=True)
            for i in range(len(tokens))
            for mark in marks
        ]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For either tokenizer the ids of all whole texts, one after the other, and how many each text
        has: none if the tokens of either do not join to the text after a space.

        A space between visible characters starts a new token in both vocabularies, whatever stands
        around it, so a word that repeats is encoded once.
        """
        words = defaultdict(count().__next__)
        numbers = [list(map(words.__getitem__, _SPACE.split(text))) if text else [] for text in texts]
        first = [self.first.encode(f" {word}") for word in words]
        second = self.second.encode(list(words), num_threads=1)
        kept = np.array([self._joins(*found) for found in zip(words, first, second, strict=True)], bool)

        found = []
        numbers = [np.array(n if all(map(kept.__getitem__, n)) else [], np.int64) for n in numbers]
        n_words, numbers = np.array([len(n) for n in numbers]), np.concatenate([np.empty(0, np.int64), *numbers])
        for side in (first, second):
            sizes = np.array([len(ids) for ids in side], np.int64)
            ids = np.fromiter(chain.from_iterable(side), np.int32, sizes.sum())
            chosen, starts = sizes[numbers], np.cumsum(sizes) - sizes
            offsets = np.arange(chosen.sum()) - np.repeat(np.cumsum(chosen) - chosen, chosen)
            found.append((ids[np.repeat(starts[numbers], chosen) + offsets], _sums(chosen, n_words)))
        return found

    def _joins(self, word: str, *found: list[int]) -> bool:
        data = f" {word}".encode()
        return all(b"".join(map(tokens.__getitem__, ids)) == data for tokens, ids in zip(self.tokens, found, strict=True))


@lru_cache(maxsize=1)
def _tokenizers(rank_file: str, piece_file: str) -> TokenizerPair:
    return TokenizerPair(rank_file, piece_file)


def piece_file(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _side_by_side(first: np.ndarray, second: np.ndarray, first_sizes: np.ndarray, second_sizes: np.ndarray) -> np.ndarray:
    """Runs of ``first`` and ``second`` in turn, each as long as the sizes say."""
    both = np.empty(len(first) + len(second), np.int32)
    both[np.arange(len(first)) + np.repeat(np.cumsum(second_sizes) - second_sizes, first_sizes)] = first
    both[np.arange(len(second)) + np.repeat(np.cumsum(first_sizes), second_sizes)] = second
    return both


def _ends(sizes: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the tokens of both sides end, and a mark of who ends at each byte."""
    ends = [np.cumsum(s, dtype=np.int64) for s in sizes]
    marks = np.zeros(int(ends[0][-1]) + 1 if len(ends[0]) else 1, np.uint8)
    marks[ends[0]] |= _ENDS_A
    marks[ends[1]] |= _ENDS_B
    return *ends, marks


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; a run may be empty."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    stops = np.cumsum(counts)
    return total[stops] - total[stops - counts]


def align_block(pair: TokenizerPair, texts: list[str]) -> dict[str, np.ndarray | list]:
    """The alignment of some texts: per text its numbers of groups and links, the
    digest of its groups, and its windows; per distinct window its links, as places in the list of
    id pairs; and per id pair how many links have it."""
    (a, n_first), (b, n_second) = pair.encode(texts)
    ends_a, ends_b, marks = _ends((pair.sizes[0][a], pair.sizes[1][b]))

    # An anchor: tokens of both sides end, and those after them start with a space or another text.
    last_a, last_b = (np.zeros(len(ids), bool) for ids in (a, b))
    last_a[:-1], last_b[:-1] = pair.spaced[0][a[1:]], pair.spaced[1][b[1:]]
    last_a[np.cumsum(n_first)[n_first > 0] - 1] = True
    last_b[np.cumsum(n_second)[n_second > 0] - 1] = True
    marks[ends_a[last_a]] |= _WORD_A
    marks[ends_b[last_b]] |= _WORD_B
    anchor = _ENDS_A | _ENDS_B | _WORD_A | _WORD_B
    stop_a, stop_b = (np.flatnonzero(marks[ends] == anchor) + 1 for ends in (ends_a, ends_b))
    size_a, size_b = (np.diff(stops, prepend=0) for stops in (stop_a, stop_b))
    shared = marks[ends_a] & _ENDS_B > 0
    text_windows = _sums(marks[ends_a] == anchor, n_first)
    n_groups = _sums(shared, n_first)

    # Number the distinct windows in the order of their first occurrence.
    data, seen = _side_by_side(a, b + _SECOND, size_a, size_b).tobytes(), defaultdict(count().__next__)
    edges = (4 * np.cumsum(size_a + size_b)).tolist()
    numbers = np.array([seen[data[i:j]] for i, j in zip(chain([0], edges), edges, strict=False)], np.int64)
    new = np.diff(np.maximum.accumulate(numbers), prepend=-1) > 0
    times = np.bincount(numbers, minlength=len(seen))

    # Align each of them once.
    a, b = a[np.repeat(new, size_a)], b[np.repeat(new, size_b)]
    size_a, size_b = size_a[new], size_b[new]
    ends_a, ends_b, marks = _ends((pair.sizes[0][a], pair.sizes[1][b]))
    places = np.flatnonzero(marks)
    ended_a, ended_b = marks[places] & _ENDS_A > 0, marks[places] & _ENDS_B > 0
    links = a[np.cumsum(ended_a) - ended_a].astype(np.int64) << 32 | b[np.cumsum(ended_b) - ended_b]
    window_links = np.diff(np.searchsorted(places, ends_a[np.cumsum(size_a) - 1], "right"), prepend=0)
    pairs, link_pairs = np.unique(links, return_inverse=True)
    pair_links = np.bincount(link_pairs, weights=np.repeat(times, window_links), minlength=len(pairs))

    # Print the groups of each window.
    over_a, over_b = marks[ends_a] & _ENDS_B > 0, marks[ends_b] & _ENDS_A > 0
    group_a, group_b = (np.diff(np.flatnonzero(over) + 1, prepend=0) for over in (over_a, over_b))
    printed = _side_by_side(2 * a + over_a, 2 * b + over_b + 2 * len(pair.tokens[0]), group_a, group_b)
    printed = list(map(pair.printed.__getitem__, printed.tolist()))
    edges = np.cumsum(size_a + size_b).tolist()
    windows = [b"".join(printed[i:j]) for i, j in zip(chain([0], edges), edges, strict=False)]

    stops = np.cumsum(text_windows).tolist()
    digests = [
        sha256(b"".join(map(windows.__getitem__, numbers[i:j].tolist()))[:-1]).hexdigest() if j > i else ""
        for i, j in zip(chain([0], stops), stops, strict=False)
    ]
    return {
        "n_a": n_first,
        "n_b": n_second,
        "n_groups": n_groups,
        "n_links": n_first + n_second - n_groups,
        "groups_sha256": digests,
        "text_windows": text_windows,
        "windows": numbers,
        "window_links": window_links,
        "links": link_pairs,
        "pair_a": pairs >> 32,
        "pair_b": pairs & 0xFFFFFFFF,
        "pair_links": pair_links.astype(np.int64),
    }


_PER_TEXT = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint", "groups_sha256": "string"}
_PACKED = ("text_windows", "windows", "window_links", "links")
_PAIRS = ("pair_a", "pair_b", "pair_links")


def _pack(numbers: np.ndarray) -> bytes:
    """Non-negative numbers below 2**32, their bytes sorted by place, since the upper ones are mostly 0."""
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def _unpack(data: bytes) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int | None, str]]]:
    """Rows in lists of about ``BLOCK_CHARS`` characters."""
    rows, chars = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            rows.append((doc_id.as_py(), text.as_py()))
            chars += len(rows[-1][1])
            if chars >= BLOCK_CHARS:
                yield rows
                rows, chars = [], 0
    if rows:
        yield rows


def align_texts(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Blocks of aligned texts, one row for each: ``doc_id`` and the per-text numbers of
    ``align_block`` as arrays, its windows and links packed, and its id pairs with their links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, task = _tokenizers(rank_file, piece_file), TaskContext.get().partitionId()
        for number, rows in enumerate(_blocks(batches)):
            found = align_block(pair, [text for _, text in rows])
            columns = {
                "block": pa.array([(task << 32) + number]),
                "doc_id": pa.array([[doc_id for doc_id, _ in rows]], pa.list_(pa.int64())),
                **{name: pa.array([found[name]]) for name in (*_PER_TEXT, *_PAIRS)},
                **{name: pa.array([_pack(found[name])]) for name in _PACKED},
            }
            yield pa.record_batch(list(columns.values()), names=list(columns))

    kinds = {"block": "bigint", "doc_id": "array<bigint>"}
    kinds |= {name: f"array<{kind}>" for name, kind in _PER_TEXT.items()}
    kinds |= {name: "array<bigint>" for name in _PAIRS} | {name: "binary" for name in _PACKED}
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")))
    return texts.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``pair_a, pair_b, links, best``: how many links of the corpus have each pair of ids, and
    whether no pair with the same second id has more."""
    pairs = blocks.select(F.explode(F.arrays_zip(*_PAIRS)).alias("pair")).select("pair.*")
    counts = pairs.groupBy("pair_a", "pair_b").agg(F.sum("pair_links").alias("links"))
    most = counts.groupBy("pair_b").agg(F.max("links").alias("most"))
    return counts.join(most, "pair_b").select("pair_a", "pair_b", "links", (F.col("links") == F.col("most")).alias("best"))


def _with_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up the counts of each text's links in blocks that have the counts of their pairs."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            counts = row.column("counts")[0].values
            text_windows, windows, window_links, links = (_unpack(row.column(name)[0].as_py()) for name in _PACKED)
            sums = []
            for name in ("best", "links"):
                by_pair = counts.field(name).to_numpy(zero_copy_only=False).astype(np.int64)
                sums.append(pa.array(_sums(_sums(by_pair[links], window_links)[windows], text_windows)))
            texts = [row.column(name)[0].values for name in ("doc_id", *_PER_TEXT)]
            yield pa.record_batch([*texts, *sums], names=["doc_id", *_PER_TEXT, "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum`` for every row of
    ``docs``.

    The first tokenizer (A) is the byte-level one of ``rank_file`` and encodes a space and the text;
    the second (B) is the SentencePiece model of ``piece_file``, which adds the space itself. Per text
    there are the numbers of tokens, of groups between places where tokens of both end, and of links,
    pairs of tokens that share bytes. ``groups_sha256`` is the digest of the groups, written as
    ``a1,a2|b1;a3|b2,b3``. ``n_best`` counts links whose pair of ids is the most frequent one of its B
    id in the corpus, ties included, and ``count_sum`` adds up the corpus counts of all links.

    Null and empty texts, and those that either tokenizer does not keep byte by byte, count no tokens:
    all numbers are 0 and the digest is ''. Repeated rows count and are returned each time; other
    columns are not read. Both files must exist on every executor.
    """
    work = Workspace(docs.sparkSession, "alignment")
    blocks = work.store(align_texts(docs, rank_file, piece_file))
    counts = work.store(pair_counts(blocks))
    places = blocks.select("block", F.posexplode(F.arrays_zip("pair_a", "pair_b")).alias("place", "pair"))
    found = places.select("block", "place", "pair.*").join(counts, ["pair_a", "pair_b"])
    # One entry per pair of a block, so a list is no longer than the block's own.
    listed = found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "links", "best"))).alias("counts"))
    kinds = {"doc_id": "bigint", **_PER_TEXT, "n_best": "bigint", "count_sum": "bigint"}
    joined = blocks.drop(*_PAIRS).join(listed, "block", "left")
    joined = joined.withColumn("counts", F.coalesce("counts", F.array().cast(listed.schema["counts"].dataType)))
    return joined.mapInArrow(_with_scores, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))
