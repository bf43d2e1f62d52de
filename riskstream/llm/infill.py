"""Fill-in-the-middle training texts, made from seekable compressed frames.

Every text is stored as independent Zstandard frames with the number of code points up to the end
of each. A part of a text is then had by passing on the frames inside it as they are and opening
only the two that its ends cut. A transformed text is a list of such frames too, so digests and the
way back read it frame by frame, however long it is.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRAME_CHARS = 1 << 14
#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
FRAMES = "ends array<bigint>, frames array<binary>"


@lru_cache(maxsize=1)
def _zstd():
    import zstandard

    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


class Frames(NamedTuple):
    """A text as compressed frames; ``ends`` has the code points up to the end of each."""

    ends: list[int]
    data: list[bytes]

    @classmethod
    def of(cls, text: str) -> Frames:
        edges = range(0, len(text), FRAME_CHARS)
        data = [_zstd()[0].compress(text[i : i + FRAME_CHARS].encode()) for i in edges]
        return cls([min(i + FRAME_CHARS, len(text)) for i in edges], data)

    def __len__(self) -> int:
        return self.ends[-1] if self.ends else 0

    def stream(self) -> Iterator[bytes]:
        """The text's UTF-8 bytes, a frame at a time."""
        return map(_zstd()[1].decompress, self.data)

    def cut(self, start: int, stop: int) -> Frames:
        """The code points from ``start`` to before ``stop``; only frames that these cut are opened."""
        if start >= stop:
            return Frames([], [])
        first, last = bisect_right(self.ends, start), bisect_left(self.ends, stop)
        parts = []
        for i in range(first, last + 1):
            begin, end = self.ends[i - 1] if i else 0, self.ends[i]
            if start <= begin and end <= stop:
                parts.append(Frames([end - begin], [self.data[i]]))
            else:
                text = _zstd()[1].decompress(self.data[i]).decode()
                parts.append(Frames.of(text[max(start - begin, 0) : stop - begin]))
        return joined(parts)


def joined(parts: list[Frames]) -> Frames:
    ends, data = [], []
    for part in parts:
        before = ends[-1] if ends else 0
        ends += [before + end for end in part.ends]
        data += part.data
    return Frames(ends, data)


def fill(text: Frames, form: str, first_cut: int, second_cut: int, marks: tuple[str, str, str] = MARKS) -> Frames:
    """``text`` with its middle, between the cuts, at the end: ``psm`` has prefix, suffix, middle, and
    ``spm`` suffix, prefix, middle, each after its mark; ``plain`` is the text itself."""
    if form == "plain":
        return text
    before = dict(zip("psm", map(Frames.of, marks), strict=True))
    ranges = {"p": (0, first_cut), "m": (first_cut, second_cut), "s": (second_cut, len(text))}
    return joined([x for part in form for x in (before[part], text.cut(*ranges[part]))])


def restore(output: Frames, form: str, marks: tuple[str, str, str] = MARKS) -> Frames:
    """The text that ``fill`` turned into ``output``, found by its marks alone."""
    if form == "plain":
        return output
    starts, at, tail = {}, 0, ""
    for block in output.stream():
        text = tail + block.decode()
        for part, mark in zip("psm", marks, strict=True):
            if part not in starts and (found := text.find(mark)) >= 0:
                starts[part] = at + found
        tail = text[1 - max(map(len, marks)) :]
        at += len(text) - len(tail)
    stops = [starts[part] for part in form[1:]] + [len(output)]
    ranges = {part: (starts[part] + len(marks["psm".index(part)]), stop) for part, stop in zip(form, stops, strict=True)}
    return joined([output.cut(*ranges[part]) for part in "pms"])


def text_frames(docs: DataFrame, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``doc_id, marked, ends, frames`` for every row of ``docs``: the whole text as ``Frames``, and
    whether it holds one of the marks. A null text is an empty one; other columns are not read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                frames = [Frames.of(text.as_py()) for text in part.column("text")]
                columns = [
                    pa.array([f.ends for f in frames], pa.list_(pa.int64())),
                    pa.array([f.data for f in frames], pa.list_(pa.binary())),
                ]
                yield pa.record_batch(
                    [part.column("doc_id"), part.column("marked"), *columns], names=["doc_id", "marked", "ends", "frames"]
                )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = F.lit(False)
    for mark in marks:
        marked |= F.contains(text, F.lit(mark))
    texts = docs.select(F.col("doc_id").cast("bigint"), marked.alias("marked"), text.alias("text"))
    return texts.mapInArrow(run, f"doc_id bigint, marked boolean, {FRAMES}")


def planned_cuts(frames: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """``frames`` with ``n`` (code points), ``form``, ``first_cut`` and ``second_cut`` of each text.

    All follow from the hash of seed and ``doc_id``, so reruns agree and equal ids are cut alike; a null
    id counts as an empty text there. Empty texts, those that hold a mark and ``plain_percent`` of the
    others stay ``plain``, without cuts; of the rest, ``spm_percent`` become ``spm`` and the others ``psm``.
    """
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def number(place: int) -> Column:
        return F.conv(F.substring(digits, 8 * place + 1, 8), 16, 10).cast("bigint")

    plain = (F.col("n") == 0) | F.col("marked") | (number(2) % 100 >= 100 - plain_percent)
    spm = number(3) % 100 < spm_percent
    cuts = [number(place) % (F.col("n") + 1) for place in (0, 1)]
    frames = frames.withColumn("n", F.coalesce(F.array_max("ends"), F.lit(0)))
    return frames.withColumn("form", F.when(plain, "plain").when(spm, "spm").otherwise("psm")).withColumns(
        {
            "first_cut": F.when(F.col("form") != "plain", F.least(*cuts)),
            "second_cut": F.when(F.col("form") != "plain", F.greatest(*cuts)),
        }
    )


def _filled(planned: DataFrame, columns: dict, schema: str) -> DataFrame:
    """``columns`` of every planned text, each made from the transformed frames and the form."""
    kept = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                made = {name: [] for name in columns}
                for row in part.select(["ends", "frames", "form", "first_cut", "second_cut"]).to_pylist():
                    output = fill(Frames(row["ends"], row["frames"]), row["form"], row["first_cut"], row["second_cut"])
                    for name, of in columns.items():
                        made[name].append(of(output, row["form"]))
                yield pa.record_batch(
                    [*part.select(kept).columns, *(pa.array(x, pa.string()) for x in made.values())], names=[*kept, *made]
                )

    lengths = [F.col("first_cut").alias("prefix_chars"), (F.col("second_cut") - F.col("first_cut")).alias("middle_chars")]
    return planned.select("*", *lengths).mapInArrow(
        run, f"doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, {schema}"
    )


def _digest(frames: Frames) -> str:
    done = sha256()
    for block in frames.stream():
        done.update(block)
    return done.hexdigest()


def fill_in_middle(planned: DataFrame) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``planned_cuts``: the
    transformed text, and the code points of its prefix and middle (null if ``plain``)."""
    return _filled(planned, {"output": lambda output, form: b"".join(output.stream()).decode()}, "output string")


def infill_digests(planned: DataFrame) -> DataFrame:
    """As ``fill_in_middle``, with ``output_sha256`` in place of the text, and with
    ``restored_sha256``, the digest of the text that is rebuilt from the output."""
    columns = {
        "output_sha256": lambda output, form: _digest(output),
        "restored_sha256": lambda output, form: _digest(restore(output, form)),
    }
    return _filled(planned, columns, "output_sha256 string, restored_sha256 string")
