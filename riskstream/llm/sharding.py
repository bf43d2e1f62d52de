"""Contiguous shards of nearly equal size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskstream.llm.storage import Workspace


def shard_by_bytes(docs: DataFrame, size: Column, order: list[str], shards: int) -> DataFrame:
    """``docs`` with a column ``place``: the ``shard`` (from 0) and the ``slot`` in it (from 0,
    without gaps).

    Rows are sorted by ``order`` over the whole table and cut where the sum of ``size`` reaches
    equal parts of the total; a row on a cut goes to the shard that holds its middle. The sum
    before a row is that of the partitions before its own plus that within it, so no task sees more
    than one partition's rows, however many share a sort key. Rows equal in ``order`` may swap
    places between runs. Sizes must not be null or negative; an empty table has no shards; a
    column named ``place`` is replaced.
    """
    work = Workspace(docs.sparkSession, "shards")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "place"]
    # The row travels as one value, so its columns may have any name.
    ranged = docs.select(F.struct(*kept).alias("_doc"), size.cast("bigint").alias("_size"))
    keys = [F.col(f"_doc.`{c}`") for c in order]
    ranged = ranged.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = work.store(ranged.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()))

    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    totals = ranged.groupBy("_part").agg(F.sum("_size").alias("size"), F.count("*").alias("rows"))
    totals = totals.select(
        "_part",
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("_size_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("size").over(everywhere).alias("_total"),
    )
    within = Window.partitionBy("_part").orderBy("_row")
    placed = ranged.join(work.store(totals), "_part")
    doubled_middle = 2 * (F.col("_size_before") + F.sum("_size").over(within)) - F.col("_size")
    shard = F.least(F.lit(shards - 1), F.floor(F.try_divide(doubled_middle * shards, 2 * F.col("_total"))))
    placed = placed.select(
        "_doc",
        F.coalesce(shard, F.lit(0)).cast("int").alias("_shard"),
        (F.col("_rows_before") + F.row_number().over(within)).alias("_index"),
    )
    starts = work.store(placed.groupBy("_shard").agg(F.min("_index").alias("_start")))
    place = F.struct(F.col("_shard").alias("shard"), (F.col("_index") - F.col("_start")).alias("slot"))
    return placed.join(starts, "_shard").select("_doc.*", place.alias("place"))
