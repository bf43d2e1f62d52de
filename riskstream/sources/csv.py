"""CSV files: headerless all-string tables and typed tables with a header.

Quoted texts may hold line breaks. Spark reads files that do in one task each, which serves small files
well; larger ones are read in splits (see :mod:`riskstream.sources.csv_splits`), with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskstream.sources.csv_splits import csv_records

# Quotes are doubled inside quoted text. An empty field is null and a quoted empty one is an empty
# text; the null value is a private-use character that no field consists of, because Spark would take
# the empty text for null otherwise.
CSV_READ = {
    "multiLine": "true",
    "escape": '"',
    "nullValue": "\ue000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Numbers are typed; dates and times are kept as written.
CSV_INFER = {
    "inferSchema": "true",
    "preferDate": "false",
    "timestampFormat": "'unparsed'",
    "timestampNTZFormat": "'unparsed'",
    "dateFormat": "'unparsed'",
    "enableDateTimeParsingFallback": "false",
}
#: Folders with a larger file than this are read in splits.
LARGE_FILE = 256 << 20


def _has_large_file(spark: SparkSession, path: str) -> bool:
    longest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]
    return longest is not None and longest > LARGE_FILE


def _parsed(records: DataFrame, schema: StructType) -> DataFrame:
    return records.select(F.from_csv("record", schema.toDDL(), CSV_READ).alias("row")).select("row.*")


def _first_record(spark: SparkSession, records: DataFrame, header: bool) -> StructType:
    """The columns that Spark gives a file with this first record, all strings."""
    text = records.filter("first").select("record").first()
    lines = spark.sparkContext.parallelize([text.record] if text else [], 1)
    return spark.read.options(**CSV_READ).option("header", header).csv(lines).schema


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """A headerless CSV scan; every column is a string named ``_c0, _c1, ...``."""
    if _has_large_file(spark, path):
        records = csv_records(spark, path)
        return _parsed(records, _first_record(spark, records, header=False))
    return spark.read.options(**CSV_READ).option("header", "false").option("inferSchema", "false").csv(path)


def infer_csv_schema(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> StructType:
    """Column types of a CSV file with a header. Numbers become int/long/double; everything else
    stays a string (dates and times are kept as written, not parsed)."""
    if _has_large_file(spark, path):
        return _inferred(spark, csv_records(spark, path), sampling_ratio)
    reader = spark.read.options(**CSV_READ, **CSV_INFER).option("header", "true")
    return reader.option("samplingRatio", sampling_ratio).csv(path).schema


def _inferred(spark: SparkSession, records: DataFrame, sampling_ratio: float) -> StructType:
    names = _first_record(spark, records, header=True).names
    texts = records.filter("not first").select("record").rdd.map(lambda row: row.record)
    types = spark.read.options(**CSV_READ, **CSV_INFER).option("samplingRatio", sampling_ratio).csv(texts).schema
    schema = StructType()
    for i, name in enumerate(names):
        schema = schema.add(name, types[i].dataType if i < len(types) else "string")
    return schema


def read_csv_typed(
    spark: SparkSession, path: str, schema: StructType | None = None, sampling_ratio: float = 1.0
) -> DataFrame:
    """A CSV file with a header, with the given schema or inferred types. Empty fields are null,
    quoted empty ones are empty texts, and line breaks in quoted text are kept."""
    if _has_large_file(spark, path):
        records = csv_records(spark, path)
        return _parsed(records.filter("not first"), schema or _inferred(spark, records, sampling_ratio))
    schema = schema or infer_csv_schema(spark, path, sampling_ratio)
    return spark.read.options(**CSV_READ).option("header", "true").schema(schema).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with a header; nulls are empty fields, text is quoted where needed and
    kept exactly (Spark's writer trims surrounding spaces unless told not to)."""
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
