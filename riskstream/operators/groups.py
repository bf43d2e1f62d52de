"""Groups of rows that share values, directly or through other rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskstream.operators.keyed import write_new
from riskstream.session import new_job_dir


def linked_groups(rows: DataFrame, key: str, shared: list[Column]) -> DataFrame:
    """``<key>, group_id`` for every row: rows with an equal value in one of ``shared`` are linked, and a
    group is all that chains of links join. ``group_id`` is its smallest key; nulls link nothing. Keys
    are texts, neither null nor repeated.

    Rows are never paired up: a value passes on the smallest group among its rows, and each group
    joins the smallest one that any of its rows meets. Every group with a neighbour either joins one or
    is joined, so their number halves at least in each round, however long the chains are. Tables
    of a round are written to the shared folder, which cuts their lineage.
    """
    folder = new_job_dir(rows.sparkSession, "groups")
    values = F.array(*(F.when(value.isNotNull(), F.struct(F.lit(i).alias("of"), value.cast("string").alias("value"))) for i, value in enumerate(shared)))
    links = rows.select(F.col(key).alias("row"), F.explode(F.array_compact(values)).alias("link")).select("row", "link.*")
    links = write_new(links, f"{folder}/links")
    groups, number = rows.select(F.col(key).alias("row"), F.col(key).alias("group")), 0
    while True:
        groups = write_new(groups, f"{folder}/groups-{number}")
        met = links.join(groups, "row").groupBy("of", "value", "group").agg(F.lit(1).alias("one")).drop("one")
        lowest = met.groupBy("of", "value").agg(F.min("group").alias("lowest"))
        joins = met.join(lowest, ["of", "value"]).groupBy("group").agg(F.min("lowest").alias("into"))
        joins = write_new(joins.filter("into < group"), f"{folder}/joins-{number}")
        if joins.isEmpty():
            return groups.select(F.col("row").alias(key), F.col("group").alias("group_id"))
        joins = _ends(joins, f"{folder}/joins-{number}")
        groups = groups.join(joins, "group", "left").select("row", F.coalesce("into", "group").alias("group"))
        number += 1


def _ends(joins: DataFrame, path: str) -> DataFrame:
    """Where chains of joins lead to, by steps of twice the length each time."""
    step = 0
    while True:
        further = joins.select(F.col("group").alias("into"), F.col("into").alias("next"))
        longer = joins.join(further, "into", "left").select("group", F.coalesce("next", "into").alias("into"), F.col("next").isNotNull().alias("moved"))
        longer = write_new(longer, f"{path}-step-{step}")
        joins, step = longer.select("group", "into"), step + 1
        if longer.filter("moved").isEmpty():
            return joins
