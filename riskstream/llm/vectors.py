"""Near-duplicate embeddings by Euclidean locality-sensitive hashing and exact cosines.

Vectors are scaled to length one, where a cosine of 0.98 is a distance of 0.2. Each of several
tables projects them on random directions and cuts the projections into steps of fixed width; the
steps together are a bucket. Vectors that share a bucket in any table are compared exactly. With
the settings below a pair at cosine 0.98 shares at least one bucket with probability above 0.999,
and closer pairs more surely.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.llm.components import connected_components
from riskstream.llm.storage import Workspace

TABLES = 32
PROJECTIONS = 12
STEP = 1.5
#: Fuller buckets are compared in parts of about this many vectors, each pair of parts by itself.
PART = 1024
#: Buckets of at least this many vectors are compared by matrix products, smaller ones many at a time.
FULL = 48


def bucket_keys(vectors: np.ndarray, seed: int = 5) -> np.ndarray:
    """The bucket of every row of ``vectors`` in every table."""
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(vectors.shape[1], TABLES * PROJECTIONS))
    shifts = rng.uniform(0, STEP, TABLES * PROJECTIONS)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    steps = np.floor((unit @ directions + shifts) / STEP).astype(np.int64).reshape(len(vectors), TABLES, PROJECTIONS)
    factors = rng.integers(1, 1 << 62, PROJECTIONS, dtype=np.int64) | 1
    return (steps * factors).sum(axis=2)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch.column("vector").to_pylist()
        keys = np.empty((len(rows), TABLES), np.int64)
        sizes = np.array([len(r) for r in rows])
        for size in np.unique(sizes):
            chosen = np.flatnonzero(sizes == size)
            keys[chosen] = bucket_keys(np.array([rows[i] for i in chosen], np.float64))
        yield pa.record_batch([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))], names=[*batch.schema.names, "keys"])


class _Members:
    """Whole buckets of vectors, one after the other, as arrays. ``keys`` has the buckets that a vector
    is in by the tables before that of its row; a pair that shares one of those counts there."""

    def __init__(self, rows: pa.Table):
        for name in ("id", "table", "part", "low", "high", "bucket", "copies", "label"):
            setattr(self, name, rows.column(name).to_numpy())
        vectors = rows.column("vector").combine_chunks()
        self.sizes = np.diff(vectors.offsets.to_numpy())
        self.flat = vectors.flatten().to_numpy().astype(np.float64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.length = np.sqrt(np.add.reduceat(self.flat * self.flat, self.starts))
        self.keys = np.zeros((len(self.id), TABLES), np.int64)
        self.keys[np.arange(TABLES) < self.table[:, None]] = rows.column("keys").combine_chunks().flatten().to_numpy()

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        return self.flat[self.starts[rows][:, None] + np.arange(self.sizes[rows[0]])]


def _links_of_small(all_rows: _Members, rows: np.ndarray, least_cosine: float) -> Iterator[tuple]:
    """Links among ``rows`` of small buckets: neighbours at distance 1, then at 2, and so on."""
    found, away, m = [], 1, all_rows
    while away < len(rows):
        a, b = rows[:-away], rows[away:]
        near = m.bucket[a] == m.bucket[b]
        if not near.any():
            break
        a, b, away = a[near], b[near], away + 1
        near = (m.label[a] == m.label[b]) & (m.sizes[a] == m.sizes[b]) & ((m.low[a] == m.high[a]) | (m.part[a] != m.part[b]))
        near &= ~((m.keys[a] == m.keys[b]) & (np.arange(TABLES) < m.table[a][:, None])).any(axis=1)
        a, b = a[near], b[near]
        for size in np.unique(m.sizes[a]):
            x, y = a[m.sizes[a] == size], b[m.sizes[a] == size]
            near = np.einsum("ij,ij->i", m.vectors(x), m.vectors(y)) / (m.length[x] * m.length[y]) >= least_cosine
            found.append((x[near], y[near]))
    if not sum(len(x) for x, _ in found):
        return
    x, y = (np.concatenate(side) for side in zip(*found, strict=True))
    ids, places = np.unique(m.id[np.r_[x, y]], return_inverse=True)
    count = np.bincount(places, weights=m.copies[np.r_[y, x]]).astype(np.int64)
    left, right = np.split(places, 2)
    smallest, before = np.arange(len(ids)), None
    while before is None or (smallest != before).any():
        before = smallest.copy()
        np.minimum.at(smallest, left, before[right])
        np.minimum.at(smallest, right, before[left])
    yield ids, ids[smallest], count


def _links_of_full(m: _Members, rows: np.ndarray, least_cosine: float) -> Iterator[tuple]:
    """Links within one full bucket, or between two parts of it, all at once."""
    for label, size in {*zip(m.label[rows].tolist(), m.sizes[rows].tolist(), strict=True)}:
        alike = rows[(m.label[rows] == label) & (m.sizes[rows] == size)]
        low, high, table = m.low[alike[0]], m.high[alike[0]], m.table[alike[0]]
        x, y = alike[m.part[alike] == low], alike[m.part[alike] == high]
        near = np.full((len(x), len(y)), low != high) | (x[:, None] != y)
        for earlier in range(table):
            near &= m.keys[x, earlier][:, None] != m.keys[y, earlier]
            if not near.any():
                break
        if near.any():
            near &= m.vectors(x) @ m.vectors(y).T / (m.length[x][:, None] * m.length[y]) >= least_cosine
        if not near.any():
            continue
        ids = [m.id[x], m.id[y]]
        smallest, before = [ids[0].copy(), ids[1].copy()], None
        none = np.iinfo(np.int64).max
        while before is None or (smallest[0] != before).any():
            before = smallest[0].copy()
            smallest[1] = np.minimum(smallest[1], np.where(near, smallest[0][:, None], none).min(axis=0))
            smallest[0] = np.minimum(smallest[0], np.where(near, smallest[1], none).min(axis=1))
        counts = near.astype(np.float64)
        yield ids[0], smallest[0], (counts @ m.copies[y]).astype(np.int64)
        if low != high:
            yield ids[1], smallest[1], (m.copies[x] @ counts).astype(np.int64)


def _compare(least_cosine: float):
    """Links among the rows of each group, which arrive together. A pair counts in the first table
    that puts it into one bucket, and there in one pair of parts, so nothing counts twice. Each
    vector is returned with how many it links to and with the smallest one it is connected to."""

    def links(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        members = _Members(rows)
        edges = np.flatnonzero(np.diff(members.bucket)) + 1
        groups = np.split(np.arange(rows.num_rows), edges)
        small = [group for group in groups if len(group) < FULL]
        found = [_links_of_small(members, np.concatenate(small), least_cosine)] if small else []
        found += [_links_of_full(members, group, least_cosine) for group in groups if len(group) >= FULL]
        for ids, near_ids, count in chain.from_iterable(found):
            linked = count > 0
            yield pa.record_batch([pa.array(c[linked]) for c in (ids, near_ids, count)], names=["id", "near_id", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            buckets = held.column("bucket").to_numpy()
            ended = int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0
            if ended:
                yield from links(held.slice(0, ended))
            held = held.slice(ended)
        if held is not None and held.num_rows:
            yield from links(held)

    return run


def group_near_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Two vectors link if their labels are equal and not null and their cosine in double precision is
    at least ``least_cosine``. A vector that is null, empty or zero, or has a null or non-finite
    component, links with nothing. A component is the smallest id reachable over links. Equal
    vectors are compared once, for all of them. Rows that share an id count as further vectors.
    """
    work = Workspace(vectors.sparkSession, "vectors")
    # Single precision stays as it is until it is compared: half the bytes to shuffle, and the same values.
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("string"), F.col("embedding").cast(kind).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = work.store(rows.select("*", F.coalesce(usable, F.lit(False)).alias("usable")))

    distinct = rows.where("usable and vec_id is not null").groupBy("label", "vector")
    distinct = distinct.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    hashed = distinct.select("id", "copies", F.xxhash64("label").alias("label"), "vector")
    schema = f"id bigint, copies bigint, label bigint, vector {kind}, keys array<bigint>"
    hashed = work.store(hashed.mapInArrow(_hash, schema))

    keyed = hashed.select("id", "label", F.posexplode("keys").alias("table", "key"))
    sizes = keyed.groupBy("label", "table", "key").agg(F.ceil(F.count("*") / PART).alias("parts"), F.count("*").alias("size"))
    shared = keyed.join(sizes.where("size > 1"), ["label", "table", "key"])
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    shared = shared.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    shared = shared.select(
        "id", "table", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        F.xxhash64("label", "table", "key", F.least("part", "other"), F.greatest("part", "other")).alias("bucket"),
    )
    members = shared.join(hashed, "id").withColumn("keys", F.slice("keys", F.lit(1), F.col("table")))
    members = members.repartition("bucket").sortWithinPartitions("bucket")
    near = work.store(members.mapInArrow(_compare(least_cosine), "id bigint, near_id bigint, links bigint"))

    parts = connected_components(near.select(F.col("id").alias("a"), F.col("near_id").alias("b")), work)
    links = near.groupBy("id").agg(F.sum("links").alias("links"))
    groups = distinct.join(links, "id", "left").join(parts, F.col("id") == F.col("node"), "left").select(
        F.col("label").alias("_label"),
        F.col("vector").alias("_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    same = F.col("usable") & (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector"))
    return rows.join(groups, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
