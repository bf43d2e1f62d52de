"""Inputs that differ little from good ones: JSON with something after it, text where a number is
meant, values beyond the usual ranges, and line breaks in odd places. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from riskstream.functions.json import raw_element_texts, read_json
from riskstream.operators import documents as D
from riskstream.operators import etl, messages, tables, text
from riskstream.plans.etl import sales_csv_file_to_table
from riskstream.sources import csv

TXN = '{"txn_id": "a", "amount": 1}'


def column(spark, values, kind, expression):
    rows = spark.createDataFrame(list(enumerate(values)), f"i int, x {kind}").select("i", expression(F.col("x")).alias("y"))
    return [r.y for r in sorted(rows.collect(), key=lambda r: r.i)]


def test_json_keeps_what_is_written(spark):
    (items,) = column(spark, ['[{"b":1,"a":2}, 1.0, "x", null, "null"]'], "string", raw_element_texts)
    assert items == ['{"b":1,"a":2}', "1.0", '"x"', "null", '"null"']


def test_documents_compare_exactly(spark):
    docs = ['{"c": ["Lakeside"], "l": [9007199254740993]}', '{"c": "Lakeside", "l": [9007199254740992]}']
    city = lambda x: D.contains(read_json(x), '{"c": "Lakeside"}')
    assert column(spark, docs, "string", city) == [False, True]
    number = lambda x: D.overlaps(F.try_variant_get(read_json(x), "$.l", "variant"), "[9007199254740993]")
    assert column(spark, docs, "string", number) == [True, False]


def test_one_replacement_per_document(spark):
    docs = spark.createDataFrame([("a", '{"v":0}'), ("b", '{"v":0}')], "_id string, t string").select("_id", F.parse_json("t").alias("doc"))
    new = spark.createDataFrame([("a", '{"v":1}'), ("a", '{"v":2}'), ("c", "{}")], "_id string, t string")
    got = D.replace(docs, new.select("_id", F.parse_json("t").alias("doc"))).select("_id", F.to_json("doc").alias("t")).collect()
    assert sorted(map(tuple, got)) == [("a", '{"_id":"a","v":2}'), ("b", '{"v":0}')]


def test_edits_of_the_first_rows(spark):
    docs = spark.range(6).selectExpr("cast(id as string) as _id", "parse_json('{\"l\":[1]}') as doc", "id % 3 as age")
    first = D.with_first(docs, F.col("age") > 0, [F.col("age").desc(), F.col("_id")], 3)
    assert {r["_id"] for r in first.filter("first").collect()} == {"2", "5", "1"}
    value, hit = D.json_value(0), F.col("first")
    edits = [
        D.set_field(first, hit, "s", value), D.change_field(first, hit, "l", value), D.unset_fields(first, hit, ["l"]),
        D.merge_patch(first, hit, {"l": None}), D.array_insert(first, hit, "l", 0, value), D.array_append(first, hit, "l", value),
    ]
    for edited in edits:
        assert {r["_id"] for r in edited.filter(F.to_json("doc") != '{"l":[1]}').collect()} == {"2", "5", "1"}


def test_unsigned_integers_are_rounded_once(spark):
    cases = {
        100.49999999999999: 100, 0.5: 1, -0.4: 0, -0.5: None, 2.5: 3, 1234567.5: 1234568, float("nan"): None, float("inf"): None,
        2.0**63: 2**63, 2.0**64: None, 12345678901234567168.0: 12345678901234567168, 9007199254740993.0: int(9007199254740993.0),
    }
    assert column(spark, list(cases), "double", tables.to_unsigned_64) == list(cases.values())


def test_digits_only(spark):
    lines = spark.createDataFrame([("3 4\r",), ("5\n 6",)], "value string")
    assert {r.value for r in text.explode_squares(lines).collect()} == {3, 6}
    amounts = ["5000", ".5e4", "5e3", " 5000.5 ", "5000\n", "5,000"]
    assert column(spark, amounts, "string", lambda x: etl.decimal_greater_than(x, 1000)) == [True, False, True, True, True, False]


def test_csv_is_lossless(spark, scratch):
    values = ["a\nb", "c\rd", "e\r\nf", "", None, ' "q" ', "x\\", '"\\"', "a,b", "\n", " "]
    rows = spark.createDataFrame(list(enumerate(values)), "i int, t string")
    csv.write_csv(rows, f"{scratch}/typed")
    assert {r.i: r.t for r in csv.read_csv_typed(spark, f"{scratch}/typed").collect()} == dict(enumerate(values))


def test_sales_load_from_a_file(spark, scratch):
    with open(f"{scratch}/sales.csv", "w") as file:
        file.write('INV-1,"CUST1\nB",1500,2026-01-02\nINV-2,CUST2,900,2026-01-02\nid,customer,amount,date\n')
    got = sales_csv_file_to_table(spark, f"file://{scratch}/sales.csv", "sales_from_file").collect()
    assert [tuple(r) for r in got] == [("INV-1", "CUST1\nB", "1500", "2026-01-02")]
