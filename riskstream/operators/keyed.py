"""Keyed tables on plain Parquet: first-write-wins inserts, last-write-wins upserts, strict
appends, key audits, and table creation that never rewrites existing rows.

Picking the first or last row per key is a ``min_by``/``max_by`` aggregate over a struct of the
ordering columns. That aggregate is computed partially on each input partition before the
shuffle, so a key that holds a third of all rows costs one partial row per partition, not one
task holding every row of that key (as a window would). Results are new DataFrames; jobs write
them to a new location and never over a path the same plan reads.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class KeyConflictError(ValueError):
    """A strict append met a key that is repeated or already stored."""


def _order_struct(order: list[str | Column]) -> Column:
    return F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])


def pick_per_key(rows: DataFrame, key: str, order: list[str | Column], last: bool) -> DataFrame:
    """One row per non-null key: the first (or last) in ``order``; the order must be total.

    An ``order`` that names every column but the key is the whole row. Each column is then shuffled
    only once, and the result stays divided by the key, so a join on it needs no second shuffle.
    """
    groups = rows.filter(F.col(key).isNotNull()).groupBy(key)
    if {o for o in order if isinstance(o, str)}.issuperset(c for c in rows.columns if c != key):
        pick = F.max if last else F.min
        found = groups.agg(pick(_order_struct(order)).alias("_row"))
        return found.select(*[key if c == key else f"_row.{c}" for c in rows.columns])
    payload = F.struct(*[F.col(c) for c in rows.columns])
    pick = F.max_by if last else F.min_by
    return groups.agg(pick(payload, _order_struct(order)).alias("_row")).select("_row.*")


def insert_ignore(target: DataFrame, rows: DataFrame, key: str, order: list[str | Column]) -> DataFrame:
    """Keyed insert where the first write wins: stored keys keep their row, and a new key gets
    its first row in ``order``. Applying the same rows twice changes nothing."""
    cols = target.columns
    first = pick_per_key(rows.select(*cols, *_extra(rows, cols, order)), key, order, last=False)
    new = first.select(*cols).join(target.select(key), key, "left_anti")
    return target.unionByName(new.select(*cols))


def upsert(target: DataFrame, rows: DataFrame, key: str, order: list[str | Column]) -> DataFrame:
    """Keyed insert where the last write wins and replaces the whole stored row.

    The new rows are read once, and both sides meet in a shuffle by key: no list of keys is sent to the
    driver, however many ids the new rows have."""
    cols = target.columns
    last = pick_per_key(rows.select(*cols, *_extra(rows, cols, order)), key, order, last=True).select(*cols)
    keyless, keyed = target.filter(F.col(key).isNull()), target.filter(F.col(key).isNotNull())
    both = keyed.withColumn("_new", F.lit(False)).unionByName(last.withColumn("_new", F.lit(True)))
    replaced = F.max("_new").over(Window.partitionBy(key))
    current = both.withColumn("_replaced", replaced).filter(F.col("_new") | ~F.col("_replaced"))
    return keyless.unionByName(current.select(*cols))


def _extra(rows: DataFrame, cols: list[str], order: list[str | Column]) -> list[str]:
    return [o for o in order if isinstance(o, str) and o not in cols and o in rows.columns]


def check_new_keys(target: DataFrame, rows: DataFrame, key: str) -> None:
    """Raise if a key of ``rows`` is null, repeated or already in ``target``.

    The checks are two small actions: a grouped count of the new keys and a semi join against
    the target; both stop at the first offending key.
    """
    repeated = rows.groupBy(key).count().filter((F.col("count") > 1) | F.col(key).isNull())
    clash = repeated.select(key).limit(1).collect()
    if clash:
        raise KeyConflictError(f"repeated or null {key} in new rows: {clash[0][0]!r}")
    stored = rows.select(key).join(target.select(key), key, "left_semi").limit(1).collect()
    if stored:
        raise KeyConflictError(f"{key} already stored: {stored[0][0]!r}")


def append_strict(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Plain insert where a repeated or already-stored key is an error (nothing is appended)."""
    check_new_keys(target, rows, key)
    return target.unionByName(rows.select(*target.columns))


def check_keys(tables: dict[str, DataFrame], parents: dict[str, str], key: str) -> DataFrame:
    """Findings about keys: null keys, repeated keys, and child keys missing from the parent.

    One row per finding: ``table_name, problem, <key>, n``. All counts are grouped aggregates
    and anti joins; nothing is collected.
    """
    findings = []
    for name, df in tables.items():
        # One grouped count per table gives both findings: the null-key group and repeated keys.
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        flagged = counts.filter(F.col(key).isNull() | (F.col("n") > 1)).select(
            F.lit(name).alias("table_name"),
            F.when(F.col(key).isNull(), F.lit("null_key")).otherwise(F.lit("duplicate_key")).alias("problem"),
            key,
            "n",
        )
        findings.append(flagged)
    for child, parent in parents.items():
        orphans = (
            tables[child]
            .filter(F.col(key).isNotNull())
            .join(tables[parent].select(key), key, "left_anti")
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(child).alias("table_name"), F.lit("orphan").alias("problem"), key, "n")
        )
        findings.append(orphans)
    out = findings[0]
    for f in findings[1:]:
        out = out.unionByName(f)
    return out


def overwrite_table(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a catalog table with the rows of ``df``, whole.

    When the catalog does not know the table but its warehouse folder is still there (a
    catalog that lives only as long as its session), that folder is attached as the table
    again and its rows are replaced, so a rerun in a new session gives the same table.
    """
    spark = df.sparkSession
    try:
        df.write.mode("overwrite").format("parquet").saveAsTable(name)
    except Exception as err:
        if "LOCATION_ALREADY_EXISTS" not in str(err):
            raise
        location = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"
        spark.catalog.createTable(name, path=location, source="parquet", schema=df.schema)
        df.write.insertInto(name, overwrite=True)
    return spark.table(name)


def ensure_tables(spark: SparkSession, location: str, schemas: dict[str, StructType]) -> DataFrame:
    """Create each table folder ``<location>/<name>.parquet`` that is missing, empty and with its
    fixed schema; an existing table keeps its rows and schema. Returns ``table_name, row_count``."""
    counts = []
    for name, schema in schemas.items():
        path = f"{location.rstrip('/')}/{name}.parquet"
        try:
            df = spark.read.parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
            df = spark.read.parquet(path)
        counts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def ensure_catalog_tables(spark: SparkSession, schemas: dict[str, StructType]) -> DataFrame:
    """The catalog form of :func:`ensure_tables`: create each missing Parquet table (like
    ``CREATE TABLE IF NOT EXISTS ... USING parquet``); existing tables are not touched.
    Returns ``table_name, row_count``."""
    counts = []
    for name, schema in schemas.items():
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, source="parquet", schema=schema)
        counts.append(
            spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write a result to a new folder (failing if it exists) and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
