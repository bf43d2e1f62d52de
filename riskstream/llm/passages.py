"""Exact removal of passages that repeat across documents, by refining suffix buckets.

Two suffixes that start with the same passage of ``length`` bytes share a bucket at every prefix
length up to it. Buckets are refined the way a suffix array is built from them: a bucket of
prefixes of n bytes is split by the bucket names at the later offset n, and the new names are
used again for the next length. A name is a 64-bit value computed from the two names that it
combines, so every task arrives at the same names without asking another.

Refining all suffixes of a corpus to the end would move far more than the corpus. So it is done
in two rounds:

1. Buckets of 16 bytes. Each passage is represented by the smallest bucket name within it, which
   a copy of the passage has too. Representatives that only one document has end here.
2. Passages with a shared representative are refined to their full length, and a passage that
   also starts in a document with a smaller id is marked.

Neighbouring passages mostly have the same representative and travel as one run. Names are
compared in slices of the name range. A task sends a slice one document per run of equal
passages and settles the others itself, so that a passage in very many documents reaches a slice
once per task. A representative in very many documents with differing surroundings is split up:
its passages go to slices by their full names.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.llm.storage import Workspace

PREFIX = 16
#: Bytes of text whose names go to one slice, and so to one call of a task.
SLICE_BYTES = 8 << 20
#: Documents with one representative from which its passages are split among slices.
CROWDED = 20_000
#: Positions named at once, which keeps the arrays in the processor's cache, and the longest run.
BLOCK = 1 << 16
RUN = 32
#: Rows whose texts are joined at once.
ROWS = 512
#: Passages or representatives that a task gathers before it sends them.
GATHERED = 1 << 19

_BYTE_NAMES = np.random.default_rng(2).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs of neighbouring passages with one representative: its name, the document, where the
    first passage starts, how many there are, and the names of the first and last one."""

    representative: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray
    first: np.ndarray
    last: np.ndarray


def refine(names: np.ndarray, later: np.ndarray, offset: int) -> np.ndarray:
    """Names of longer prefixes: buckets ``names`` split by the buckets ``later`` at ``offset``."""
    size = min(len(names), len(later) - offset)
    return names[:size] * _MIX + (later[offset : offset + size] ^ (names[:size] >> np.uint64(32)))


def bucket_names(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket names of all prefixes of ``PREFIX`` and of ``length`` bytes."""
    by_length = {1: _BYTE_NAMES[data]}
    known = 1
    while known < PREFIX:
        by_length[2 * known] = refine(by_length[known], by_length[known], known)
        known *= 2
    names = by_length[PREFIX]
    while known < length:
        step = next(n for n in (16, 8, 4, 2, 1) if n <= length - known)
        names = refine(names, by_length[step], known)
        known += step
    return by_length[PREFIX], names


def least_in_window(names: np.ndarray, width: int) -> np.ndarray:
    known = 1
    while known < width:
        step = min(known, width - known)
        names = np.minimum(names[:-step], names[step:])
        known += step
    return names


def find_runs(ids: np.ndarray, texts: list[bytes], length: int) -> Iterator[tuple[Runs, np.ndarray, np.ndarray]]:
    """The runs of every text, block by block, with the bytes of all texts and the place of each
    run in them. A text shorter than a passage has none."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum(sizes)
    for low in range(0, len(data), BLOCK):
        part = data[low : low + BLOCK + length - 1]
        count = len(part) - length + 1
        if count <= 0:
            break
        prefixes, names = bucket_names(part, length)
        least = least_in_window(prefixes, length - PREFIX + 1)
        place = np.arange(low, low + count)
        a, b = np.searchsorted(ends, [low, low + count - 1], side="right")
        doc = np.repeat(np.arange(a, b + 1), np.diff(np.r_[low, np.minimum(ends[a : b + 1], low + count)]))
        whole = place + length <= ends[doc]
        new = whole & np.r_[True, (least[1:] != least[:-1]) | ~whole[:-1] | (doc[1:] != doc[:-1])]
        first = np.flatnonzero(new)
        if not len(first):
            continue
        run_of = np.cumsum(new) - 1
        new |= whole & ((np.arange(count) - first[np.maximum(run_of, 0)]) % RUN == 0)
        first = np.flatnonzero(new)
        counts = np.add.reduceat(whole.astype(np.int64), first)
        start = place[first] - (ends - sizes)[doc[first]]
        # Mixed once more: the smallest names all lie in the first slices.
        found = Runs(least[first] * _MIX, ids[doc[first]], start, counts, names[first], names[first + counts - 1])
        yield found, data, place[first]


def _runs_of(batch: pa.RecordBatch, length: int) -> Iterator[tuple[Runs, np.ndarray, np.ndarray]]:
    """The runs of the rows that have an id and a text, a few rows at a time to save memory."""
    batch = batch.filter(pc.and_(batch.column("doc_id").is_valid(), batch.column("text").is_valid()))
    for start in range(0, batch.num_rows, ROWS):
        part = batch.slice(start, ROWS)
        ids = part.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
        yield from find_runs(ids, [t.as_py().encode() for t in part.column("text")], length)


def _slices_of(names: np.ndarray, bits: int) -> np.ndarray:
    return (names >> np.uint64(64 - bits)).astype(np.int32) if bits else np.zeros(len(names), np.int32)


def _short(names: np.ndarray, bits: int) -> np.ndarray:
    """The part of a name that is compared in the first round: its slice and 32 bits more. Two
    names that are taken for one only cost the second round some work."""
    return (names >> np.uint64(32 - bits)).astype(np.int64)


def _packed(numbers: np.ndarray) -> bytes:
    """Eight-byte numbers with their highest bytes first and together, for the compression of
    shuffled data."""
    return numbers.astype(">i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(">i8").ravel().astype(np.int64)


def _rank_in_group(group: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each stretch of equal values."""
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][: len(group)])
    return np.arange(len(group)) - np.repeat(first, np.diff(np.r_[first, len(group)]))


def _representatives(length: int, bits: int):
    """Sends every slice the representatives of a task's documents. Two documents per name are
    enough to show that it is shared, with the number of all; further ones are known to share it."""

    def send(names: np.ndarray, docs: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((docs, names))
        names, docs = names[order], docs[order]
        fresh = np.r_[True, (names[1:] != names[:-1]) | (docs[1:] != docs[:-1])]
        names, docs = names[fresh], docs[fresh]
        rank = _rank_in_group(names)
        first = np.flatnonzero(rank == 0)
        sharing = np.zeros(len(names), np.int64)
        sharing[first] = np.diff(np.r_[first, len(names)])
        rows = []
        for known, chosen in ((False, np.flatnonzero(rank < 2)), (True, np.flatnonzero(rank >= 2))):
            where = _dealt_out(len(chosen), bits) if known else (names[chosen] >> 32).astype(np.int32)
            for number, part in _by_slice(where):
                part = chosen[part]
                low = names[part].astype(np.uint32).tobytes()
                rows.append((number, known, low, _packed(docs[part]), _packed(sharing[part])))
        yield _batch(rows, ["slice", "known", "names", "docs", "sharing"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, docs, gathered = [], [], 0
        for batch in batches:
            for runs, _, _ in _runs_of(batch, length):
                names.append(_short(runs.representative, bits))
                docs.append(runs.doc)
                gathered += len(runs.doc)
                if gathered >= GATHERED:
                    yield from send(np.concatenate(names), np.concatenate(docs))
                    names, docs, gathered = [], [], 0
        if gathered:
            yield from send(np.concatenate(names), np.concatenate(docs))

    return run


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.int32(), pa.bool_(), *[pa.binary()] * (len(names) - 2)]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def _dealt_out(count: int, bits: int) -> np.ndarray:
    """Slices for what no slice has to compare, in even parts."""
    return (np.arange(count) // 4096 % (1 << bits)).astype(np.int32)


def _by_slice(slices: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(slices, kind="stable")
    cuts = np.flatnonzero(np.diff(slices[order], prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield int(slices[order[a]]), order[a:b]


def _shared_names(table: pa.Table) -> pa.Table:
    """The names of a slice that several documents have, with each such document that was sent;
    without a document, those that very many have. 32 bits of a name are enough from here on."""
    names, docs = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    asked = []
    for row in table.to_pylist():
        part = np.frombuffer(row["names"], np.uint32), _unpacked(row["docs"]), _unpacked(row["sharing"])
        if row["known"]:
            names.append(part[0].view(np.int32))
            docs.append(part[1])
        else:
            asked.append(part)
    crowded = np.zeros(0, np.int32)
    if asked:
        name, doc, sharing = (np.concatenate(x) for x in zip(*asked, strict=True))
        order = np.argsort(name, kind="stable")
        name, doc = name[order], doc[order]
        first = np.flatnonzero(np.r_[True, name[1:] != name[:-1]])
        several = np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)
        shared = np.repeat(several, np.diff(np.r_[first, len(name)]))
        names.append(name[shared].view(np.int32))
        docs.append(doc[shared])
        crowded = name[first][np.add.reduceat(sharing[order], first) >= CROWDED].view(np.int32)
    doc_ids = pa.concat_arrays([pa.array(np.concatenate(docs)), pa.nulls(len(crowded), pa.int64())])
    return pa.table({"doc_id": doc_ids, "name": np.concatenate([*names, crowded])})


def _passages(length: int, bits: int):
    """Sends every slice the runs whose representative is shared, with their bytes. Of equal runs
    in a task only those of the smallest document are sent; the others are repeats of it."""

    def send(runs: Runs, spans: list[bytes], slices: np.ndarray) -> Iterator[pa.RecordBatch]:
        same = runs.first * _MIX + runs.last * np.uint64(3) + runs.count.astype(np.uint64)
        order = np.lexsort((runs.doc, same))
        group = same[order]
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        smallest = np.repeat(runs.doc[order][first], np.diff(np.r_[first, len(group)]))
        repeats = np.zeros(len(order), bool)
        repeats[order] = runs.doc[order] > smallest
        rows = []
        for known in (False, True):
            chosen = np.flatnonzero(repeats == known)
            for number, part in _by_slice(_dealt_out(len(chosen), bits) if known else slices[chosen]):
                part = chosen[part]
                content = b"" if known else zstandard.compress(b"".join([spans[i] for i in part]))
                rows.append((number, known, *(_packed(x[part]) for x in (runs.doc, runs.start, runs.count)), content))
        yield _batch(rows, ["slice", "known", "docs", "starts", "counts", "content"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, spans, slices = [], [], []
        for batch in batches:
            batch = batch.filter(batch.column("_names").is_valid())
            lists = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("_names", "_crowded"))
            shared, crowded = map(np.sort, lists)
            for found, data, place in _runs_of(batch, length):
                name = _short(found.representative, bits).astype(np.int32)
                chosen = np.flatnonzero(_among(name, shared))
                split = _among(name[chosen], crowded)
                for part, single in ((chosen[~split], False), (chosen[split], True)):
                    if not len(part):
                        continue
                    picked, at = Runs(*(x[part] for x in found)), place[part]
                    if single:
                        picked, at = _single_passages(picked, data, at, length)
                    runs.append(picked)
                    spans += [data[a : a + n + length - 1].tobytes() for a, n in zip(at, picked.count, strict=True)]
                    slices.append(_slices_of(picked.first if single else picked.representative, bits))
                if len(spans) >= GATHERED // 4:
                    yield from send(Runs(*map(np.concatenate, zip(*runs, strict=True))), spans, np.concatenate(slices))
                    runs, spans, slices = [], [], []
        if spans:
            yield from send(Runs(*map(np.concatenate, zip(*runs, strict=True))), spans, np.concatenate(slices))

    return run


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _single_passages(runs: Runs, data: np.ndarray, place: np.ndarray, length: int) -> tuple[Runs, np.ndarray]:
    """Each passage of the runs as a run of its own."""
    inside = _rank_in_group(np.repeat(np.arange(len(place)), runs.count))
    spread = Runs(*(np.repeat(x, runs.count) for x in runs))
    at = np.repeat(place, runs.count) + inside
    names = np.array([bucket_names(data[a : a + length], length)[1][0] for a in at], np.uint64)
    ones = np.ones(len(at), np.int64)
    return spread._replace(start=spread.start + inside, count=ones, first=names, last=names), at


def _marked(length: int):
    """Byte ranges of a slice's passages that also start in a document with a smaller id."""

    def run(table: pa.Table) -> pa.Table:
        doc, start, end = ([np.zeros(0, np.int64)] for _ in range(3))
        asked = []
        for row in table.to_pylist():
            docs, starts, counts = (_unpacked(row[c]) for c in ("docs", "starts", "counts"))
            if row["known"]:
                doc.append(docs)
                start.append(starts)
                end.append(starts + counts + length - 1)
            else:
                asked.append((docs, starts, counts, zstandard.decompress(row["content"])))
        if asked:
            docs, starts, counts = (np.concatenate([a[i] for a in asked]) for i in range(3))
            data = np.frombuffer(b"".join([a[3] for a in asked]), np.uint8)
            spans = np.cumsum(counts + length - 1) - (counts + length - 1)
            run_of = np.repeat(np.arange(len(docs)), counts)
            inside = _rank_in_group(run_of)
            at = spans[run_of] + inside
            names = np.concatenate(
                [bucket_names(data[a : a + BLOCK + length - 1], length)[1] for a in range(0, len(data) - length + 1, BLOCK)]
            )[at]
            order = np.argsort(names, kind="stable")
            group = names[order]
            first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            smallest = np.repeat(np.minimum.reduceat(docs[run_of][order], first), np.diff(np.r_[first, len(group)]))
            repeat = np.zeros(len(order), bool)
            repeat[order] = docs[run_of][order] > smallest
            begins = repeat & np.r_[True, ~repeat[:-1] | (run_of[1:] != run_of[:-1])]
            stops = repeat & np.r_[~repeat[1:] | (run_of[1:] != run_of[:-1]), True]
            a, b = np.flatnonzero(begins), np.flatnonzero(stops)
            doc.append(docs[run_of[a]])
            start.append((starts[run_of] + inside)[a])
            end.append((starts[run_of] + inside)[b] + length)
        return pa.table({"doc_id": np.concatenate(doc), "start": np.concatenate(start), "end": np.concatenate(end)})

    return run


def repeated_ranges(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, start, end``: byte ranges (UTF-8, ``end`` exclusive) of ``docs`` covered by
    passages of ``length`` bytes that also start in a document with a smaller ``doc_id``. Ranges of
    a document may overlap. Texts shorter than a passage, null texts and rows without an id have
    none; rows that share an id count as one document.

    All columns of ``docs`` go along to the second round. A caller that joins the ranges to the same
    ``docs`` by ``doc_id`` thus has Spark shuffle the texts once for both."""
    if length < 2 * PREFIX:
        raise ValueError(f"passages need at least {2 * PREFIX} bytes")
    work = Workspace(docs.sparkSession, "passages")
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    bits = min(max((size // SLICE_BYTES).bit_length(), 4), 24)

    columns = "slice int, known boolean, names binary, docs binary, sharing binary"
    sent = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(_representatives(length, bits), columns)
    shared = work.store(sent.groupBy("slice").applyInArrow(_shared_names, "doc_id bigint, name int"))
    crowded = work.store(shared.where("doc_id is null").select("name", F.lit(True).alias("crowded")).distinct())
    names = shared.where("doc_id is not null").join(crowded, "name", "left").groupBy(F.col("doc_id").alias("_names_id"))
    names = names.agg(
        F.collect_list("name").alias("_names"), F.collect_list(F.when(F.col("crowded"), F.col("name"))).alias("_crowded")
    )

    columns = "slice int, known boolean, docs binary, starts binary, counts binary, content binary"
    sent = docs.join(names, docs.doc_id == names._names_id, "left").mapInArrow(_passages(length, bits), columns)
    return sent.groupBy("slice").applyInArrow(_marked(length), "doc_id bigint, start bigint, end bigint")


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with a column ``repeats``: ``kept``, the bytes of the text outside all repeated
    ranges, joined, and ``starts`` and ``ends`` of the merged ranges in order. A null text counts as
    empty. A column of this name is replaced."""
    return _with_cuts(docs, length, pa.binary())


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with the repeated ranges cut out of ``text``, and ``n_chars``, if there, brought up
    to date. A character that a cut splits is dropped. Every row stays, also with nothing left."""
    own = "repeats_before" if "repeats" in docs.columns else "repeats"
    cleaned = _with_cuts(docs.withColumnRenamed("repeats", own), length, pa.string())
    text = F.when(F.col("text").isNotNull(), F.col("repeats.kept"))
    new = {"text": text, "n_chars": F.length(text).cast("bigint"), "repeats": F.col(own)}
    return cleaned.select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])


def _with_cuts(docs: DataFrame, length: int, kept_type: pa.DataType) -> DataFrame:
    @F.arrow_udf(f"struct<kept: {kept_type}, starts: array<bigint>, ends: array<bigint>>")
    def cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        parts = [
            _cut(text.as_py() or "", start.values, end.values)
            for text, start, end in zip(texts, starts, ends, strict=True)
        ]
        kept = [p[0] if kept_type == pa.binary() else p[0].decode("utf-8", "ignore") for p in parts]
        numbers = [pa.array([p[i] for p in parts], pa.list_(pa.int64())) for i in (1, 2)]
        return pa.StructArray.from_arrays([pa.array(kept, kept_type), *numbers], ["kept", "starts", "ends"])

    ranges = repeated_ranges(docs, length).groupBy(F.col("doc_id").alias("_repeats_id"))
    ranges = ranges.agg(F.collect_list(F.struct("start", "end")).alias("_ranges"))
    joined = docs.join(ranges, docs.doc_id == ranges._repeats_id, "left")
    repeats = cut(F.col("text").cast("string"), F.col("_ranges.start"), F.col("_ranges.end"))
    return joined.select(*[docs[c] for c in docs.columns if c != "repeats"], repeats.alias("repeats"))


def _cut(text: str, starts: pa.Array | None, ends: pa.Array | None) -> tuple[bytes, np.ndarray, np.ndarray]:
    data = text.encode()
    if starts is None:
        return data, np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, end = starts.to_numpy(), ends.to_numpy()
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.r_[True, start[1:] > end[:-1]]
    start, end = start[new], end[np.r_[new[1:], True]]
    gaps = zip([0, *end.tolist()], [*start.tolist(), len(data)], strict=True)
    return b"".join([data[a:b] for a, b in gaps]), start, end
