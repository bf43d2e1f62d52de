"""Parameterized Spark SQL over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_query(spark: SparkSession, sql: str, args: dict | list | None = None, **tables: DataFrame) -> DataFrame:
    """Run SQL with values bound by name (``:name``) or position (``?``), never pasted into the
    text; ``{name}`` in the text refers to a DataFrame passed as a keyword. A query naming a
    parameter that is not bound fails with Spark's UNBOUND_SQL_PARAMETER error."""
    return spark.sql(sql, args=args, **tables)
