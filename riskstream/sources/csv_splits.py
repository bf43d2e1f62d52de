"""Large CSV files read by many tasks, though quoted texts may hold line breaks.

A split of a file may start inside a quoted text, which only all that precedes it can tell. Every
split is therefore first read under both assumptions, to see whether its end lies inside quotes. Put
together from the start of the file, these answers give the true state at each split's start. Then
each split puts its lines together to records, and only records that cross a split go through a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskstream.operators.keyed import write_new
from riskstream.session import new_job_dir

_TO_CLOSING_QUOTE = re.compile(r'(?:[^"]++|"")*+"')
#: What a split has of a record that it shares with others: its end, all that lies between, its start.
_END, _MIDDLE, _START = 0, 1, 2


def inside_after(line: str, inside: bool) -> bool:
    """Whether a quoted text is open after ``line``, if one is or is not before it. A quote opens a text
    only where a field starts, and a doubled one stands for itself."""
    at = 0
    while True:
        if inside or line.startswith('"', at):
            closed = _TO_CLOSING_QUOTE.match(line, at + (not inside))
            if not closed:
                return True
            at, inside = closed.end(), False
        comma = line.find(",", at)
        if comma < 0:
            return False
        at = comma + 1


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """The lines of each split in turn, in one or several batches."""
    for batch in batches:
        if batch.num_rows:
            keys = np.stack([batch.column("file").to_numpy(), batch.column("block").to_numpy()])
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(edges, edges[1:], strict=False):
                yield tuple(keys[:, start].tolist()), batch.slice(start, stop - start)


def _quoted(lines: pa.Array) -> list[int]:
    return np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)).tolist()


def _split_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split, whether its end lies inside quotes if its start does not, and if it does."""
    ends: dict[tuple[int, int], tuple[bool, bool]] = {}
    for split, run in _runs(batches):
        outside, inside = ends.get(split, (False, True))
        lines = run.column("value")
        for i in _quoted(lines):
            line = lines[i].as_py()
            outside, inside = inside_after(line, outside), inside_after(line, inside)
        ends[split] = outside, inside
    rows = [(*split, *end) for split, end in ends.items()]
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
    yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["file", "block", "outside", "inside"])


def _split_starts(ends: DataFrame) -> DataFrame:
    """``file, block, inside``: the state at the start of every split. A split either fixes the state at
    its end, keeps it, or turns it over; so it is the last fixed one, turned as often as since then."""
    order = Window.partitionBy("file").orderBy("block")
    fixed = F.col("outside") == F.col("inside")
    turns = F.sum(F.when(~fixed & F.col("outside"), 1).otherwise(0)).over(order)
    ends = ends.select("*", turns.alias("turns"))
    last = F.last(F.when(fixed, F.struct(F.col("outside").cast("int").alias("state"), "turns")), ignorenulls=True).over(order)
    none = F.struct(F.lit(0).alias("state"), F.lit(0).cast("bigint").alias("turns"))
    ends = ends.select("file", "block", "turns", F.coalesce(last, none).alias("last"))
    state = (F.col("last.state") + F.col("turns") - F.col("last.turns")) % 2 == 1
    return ends.select("file", "block", F.lag(state, 1, False).over(order).alias("inside"))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records, with null as ``part``, and a split's parts of those that it shares."""
    split, inside, held, shared = None, False, [], False

    def made(texts: pa.Array, part: int | None, first: bool = False) -> pa.RecordBatch:
        count = len(texts)
        columns = [
            pa.array([split[0]] * count, pa.int64()),
            pa.array([split[1]] * count, pa.int64()),
            pa.array([part] * count, pa.int32()),
            pa.array([first and i == 0 for i in range(count)], pa.bool_()),
            texts,
        ]
        return pa.record_batch(columns, names=["file", "block", "part", "first", "record"])

    def left() -> Iterator[pa.RecordBatch]:
        if held:
            yield made(pa.array(["\n".join(held)]), _MIDDLE if shared else _START, fresh)

    fresh = False
    for key, run in _runs(batches):
        if key != split:
            yield from left()
            split, held, fresh = key, [], key[1] == 0
            inside = shared = bool(run.column("inside")[0].as_py())
        lines, start = run.column("value"), 0
        for i in _quoted(lines):
            after = inside_after(lines[i].as_py(), inside)
            if after and not inside and i > start:
                yield made(lines.slice(start, i - start), None, fresh)
                fresh = False
            if after and not inside:
                start = i
            elif inside and not after:
                text = "\n".join([*held, *lines.slice(start, i + 1 - start).to_pylist()])
                yield made(pa.array([text]), _END if shared else None, fresh)
                start, held, shared, fresh = i + 1, [], False, False
            inside = after
        if inside:
            held += lines.slice(start).to_pylist()
        elif start < len(lines):
            yield made(lines.slice(start), None, fresh)
            fresh = False
    yield from left()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record, first``: the text of every record of the CSV files in ``path``, without its line end, and
    whether it is its file's first. Fields are separated by commas; lines end in ``\\n`` or ``\\r\\n``.
    Empty lines between records are left out."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"
    )
    ends = lines.mapInArrow(_split_ends, "file bigint, block bigint, outside boolean, inside boolean")
    # One row per split, so it is a small table beside the files, whatever their size.
    starts = write_new(_split_starts(ends), f"{new_job_dir(spark, 'csv')}/starts")
    placed = lines.join(F.broadcast(starts), ["file", "block"])
    kinds = "file bigint, block bigint, part int, first boolean, record string"
    found = placed.select("file", "block", "inside", "value").mapInArrow(_records, kinds)
    records = found.filter("part is null").select("record", "first")
    if not starts.filter("inside").isEmpty():
        order = Window.partitionBy("file").orderBy("block", "part")
        parts = found.filter("part is not null")
        parts = parts.withColumn("number", F.sum((F.col("part") == _START).cast("int")).over(order))
        parts = parts.groupBy("file", "number").agg(
            F.sort_array(F.collect_list(F.struct("block", "part", "record"))).alias("parts"), F.max("first").alias("first")
        )
        records = records.unionByName(parts.select(F.array_join("parts.record", "\n").alias("record"), "first"))
    ended = F.when(F.endswith("record", F.lit("\r")), F.expr("left(record, length(record) - 1)")).otherwise(F.col("record"))
    return records.select(ended.alias("record"), "first").filter("record <> ''")
