"""Large CSV files in splits against Spark's own reading of whole files."""

import os
import random

import pytest
from pyspark.sql import functions as F

from riskstream.sources import csv
from riskstream.sources.csv_splits import inside_after


@pytest.fixture()
def small_splits(spark):
    """Splits of a few lines each."""
    keys = {"spark.sql.files.maxPartitionBytes": "150b", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in keys}
    for key, value in keys.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def both_ways(monkeypatch, read):
    whole = read()
    monkeypatch.setattr(csv, "LARGE_FILE", 0)
    split = read()
    assert split.schema == whole.schema
    rows = [sorted(map(tuple, df.collect()), key=repr) for df in (whole, split)]
    assert rows[0] == rows[1] and rows[0]
    return split


@pytest.mark.parametrize(("seed", "end"), [(0, "\n"), (1, "\r\n")])
def test_splits_equal_whole_files(spark, scratch, monkeypatch, small_splits, seed, end):
    # Made-up fields for the test: breaks, quotes, separators, empty texts, and a text over many splits.
    rng = random.Random(seed)
    texts = ["plain", "", '""', '"a, b"', '"x\ny"', '"say ""hi""\n,""\n"', '"\n\n\n"', '"tail"""', 'in"ner', " ", '"é\n日本"']
    texts.append('"' + "long, line\n" * 60 + '"')
    os.mkdir(f"{scratch}/files")
    for name in ("a", "b"):
        rows = [f"{i},{rng.choice(texts)},{rng.choice(['1.5', '2', ''])},{rng.choice(texts)}" for i in range(120)]
        with open(f"{scratch}/files/{name}.csv", "w", newline="") as file:
            file.write(end.join(["id,text,amount,more", *rows, ""]))
    read = lambda: csv.read_csv_typed(spark, f"{scratch}/files")
    split = both_ways(monkeypatch, read)
    assert dict(split.dtypes) == {"id": "int", "text": "string", "amount": "double", "more": "string"}
    monkeypatch.undo()
    both_ways(monkeypatch, lambda: csv.read_csv_raw(spark, f"{scratch}/files"))


def test_one_large_file_is_read_by_many_tasks(spark, sf0001, scratch, monkeypatch, small_splits):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000b")
    table = spark.read.parquet(f"{sf0001}/labelled_txns.parquet")
    csv.write_csv(table.withColumn("note", F.lit("two\nlines")).coalesce(1), f"{scratch}/one")
    split = both_ways(monkeypatch, lambda: csv.read_csv_typed(spark, f"{scratch}/one"))
    tasks = split.select(F.spark_partition_id().alias("task")).distinct().count()
    assert split.count() == table.count() and tasks > spark.sparkContext.defaultParallelism / 2


def test_quotes_open_only_at_the_start_of_a_field():
    cases = {"a,b": (False, True), 'a"b': (False, False), '"a': (True, False), 'a,"b""': (True, False), '""': (False, True), '",': (True, False)}
    assert {line: (inside_after(line, False), inside_after(line, True)) for line in cases} == cases
