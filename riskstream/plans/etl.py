"""Batch ETL and text jobs: the sales load, repricing, word counts and the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.operators import etl, keyed, text
from riskstream.session import new_job_dir
from riskstream.sources.csv import read_csv_raw
from riskstream.sources.tables import read_table
from riskstream.sources.text import clean_lexicon as clean_words

SALES_COLUMNS = ["transaction_id", "customer_id", "amount", "sales_date"]


def load_sales(raw: DataFrame, table: str = "sales_filtered", threshold=1000) -> DataFrame:
    """Name the raw CSV columns, keep sales above the threshold and replace the managed table."""
    named = etl.rename_positional(raw, SALES_COLUMNS).select(*SALES_COLUMNS)
    return keyed.overwrite_table(etl.filter_sales(named, threshold), table)


def sales_csv_file_to_table(spark: SparkSession, csv_path: str, table: str = "sales_filtered", threshold=1000) -> DataFrame:
    """The sales load from a headerless CSV file read with all-string columns."""
    return load_sales(read_csv_raw(spark, csv_path), table, threshold)


def sales_csv_to_table(spark: SparkSession, data_dir: str, threshold=1000) -> DataFrame:
    """The sales load over ``receipts_raw``, the sales CSV as a headerless all-string read."""
    return load_sales(read_table(spark, data_dir, "receipts_raw"), "sales_filtered", threshold)


SALES_CSV_TO_TABLE_SQL = r"""
SELECT _c0 AS transaction_id, _c1 AS customer_id, _c2 AS amount, _c3 AS sales_date
FROM receipts_raw
WHERE regexp_matches(_c2, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
  AND CAST(trim(_c2) AS DOUBLE) > 1000
"""


def discount_amounts(spark: SparkSession, data_dir: str, rate: float = 0.10) -> DataFrame:
    """Stored amounts repriced by a discount rate."""
    store = read_table(spark, data_dir, "txn_store").select("txn_id", "amount")
    return etl.apply_discount(store, "amount", rate)


DISCOUNT_AMOUNTS_SQL = """
SELECT txn_id, amount, amount - amount * 0.10::DOUBLE AS discounted_amount FROM txn_store
"""


def corpus_word_count(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Token counts over every line of the settings corpus, written as ``token<TAB>n`` lines in
    byte order and returned read back."""
    lines = read_table(spark, data_dir, "config_lines").select(F.col("line").alias("value"))
    counts = text.word_count(lines)
    out = output or new_job_dir(spark, "word_count")
    text.word_count_lines(counts).write.mode("errorifexists").text(out)
    parts = F.split(F.col("value"), "\t")
    return (
        spark.read.text(out)
        .select(parts.getItem(0).alias("token"), parts.getItem(1).cast("bigint").alias("n"))
        .orderBy("token")
    )


CORPUS_WORD_COUNT_SQL = r"""
SELECT token, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS token FROM config_lines)
WHERE token <> ''
GROUP BY token
ORDER BY token
"""


def clean_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moderation word list: trimmed, lower-cased, without blanks or repeats."""
    return clean_words(read_table(spark, data_dir, "lexicon_words"))


def monthly_customer_sales(spark: SparkSession, data_dir: str, threshold: float = 1000, output: str | None = None) -> DataFrame:
    """Each customer's sales above the threshold per month. Repeated rows are one sale; sales without
    a readable date are written to ``<output>/undated``."""
    sales = etl.rename_positional(read_table(spark, data_dir, "receipts_raw"), SALES_COLUMNS)
    sales = etl.filter_sales(sales, threshold).distinct()
    text = F.col("sales_date")
    day = F.coalesce(
        F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")),
        F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"), text.try_cast("timestamp_ntz").cast("date")),
        F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(text, "dd/MM/yyyy")),
    )
    dated = sales.withColumn("month", F.trunc(day, "month"))
    undated = dated.filter("month is null").drop("month")
    undated.write.mode("errorifexists").parquet(f"{output or new_job_dir(spark, 'monthly_sales')}/undated")
    months = dated.filter("month is not null").groupBy("customer_id", "month")
    return months.agg(F.count("*").alias("sales"), F.sum(F.trim("amount").cast("double")).alias("total_amount"))
