"""Reading and searching JSON values: repeated names, wildcard paths, and nested schemas."""

import json
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskstream.functions.json import read_json
from riskstream.operators import documents as D
from riskstream.operators import messages, paths
from riskstream.operators.common import evaluate_once
from riskstream.plans import documents as document_plans
from riskstream.plans import feed as feed_plans
from tests import doc_model

# Made-up texts for the test; JSON readers keep the last of repeated names.
REPEATED = [
    ('{"txn_id":"a","amount":1.0,"x":1,"x":2}', {"txn_id": "a", "amount": 1.0, "x": 2}),
    ('{"txn_id":"a","txn_id":"b","amount":1,"amount":2}', {"txn_id": "b", "amount": 2}),
    ('{"txn_id":"a","amount":3,"deep":{"k":[{"k":1,"k":{"z":1,"z":2}}]}}', {"txn_id": "a", "amount": 3, "deep": {"k": [{"k": {"z": 2}}]}}),
]


@pytest.fixture(scope="module")
def repeated(spark):
    rows = [("ecom-inventory", 0, i, text.encode()) for i, (text, _) in enumerate(REPEATED)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")


def test_repeated_names_keep_the_last_value(spark, repeated):
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    parsed = evaluate_once(repeated, json=read_json(F.col("value").cast("string")))
    filtered = parsed.filter(F.col("json").isNotNull()).alias("a").join(parsed.alias("b"), "offset")
    got = {r.offset: json.loads(r.text) for r in filtered.select("offset", F.to_json("a.json").alias("text")).collect()}
    assert got == {i: value for i, (_, value) in enumerate(REPEATED)}
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == before


def test_messages_with_repeated_names_are_usable(spark, repeated):
    got = {r.offset: (r.txn_id, r.amount, r.reject_reason) for r in messages.decode_transactions(repeated).collect()}
    assert got == {i: (v["txn_id"], float(v["amount"]), None) for i, (_, v) in enumerate(REPEATED)}
    nan = [('{"txn_id":"a","txn_id":"b","amount":1,"x":NaN}',), ('{"txn_id":"a","txn_id":"b","amount":1,"x":NaN} 1',)]
    rows = spark.createDataFrame(nan, "text string").selectExpr("0 as partition", "0L as offset", "cast(text as binary) as value")
    assert sorted(r.reject_reason or "" for r in messages.decode_transactions(rows).collect()) == ["", "bad_json"]


def test_documents_with_repeated_names_are_kept(spark):
    bodies = spark.createDataFrame([('{"_id":"1","a":1,"a":2}',)], "body string").select(
        F.lit("2026-01-01").cast("timestamp_ntz").alias("received_at"), "body"
    )
    found, rejects = D.ingest(bodies)
    assert rejects.count() == 0 and found.select(F.to_json("doc")).first()[0] == '{"_id":"1","a":2}'


# Wildcard paths


def found_by(path, value):
    """Every place that a path reaches, by trying all ways to place its steps."""
    steps = re.findall(r'\*\*|\.\*|\[\*\]|\[\d+\]|\."[^"]*"|\.[^.\[*"]+', path)
    reached = {}

    def walk(place, value, i):
        if i == len(steps):
            reached[place] = value
            return
        step = steps[i]
        if step == "**":
            walk(place, value, i + 1)
        children = value.items() if isinstance(value, dict) else enumerate(value) if isinstance(value, list) else ()
        for key, child in children:
            member = isinstance(value, dict)
            fits = step == (".*" if member else "[*]") or step == (f".{key}" if member else f"[{key}]") or step == f'."{key}"'
            if step == "**" or fits:
                walk((*place, key), child, i if step == "**" else i + 1)

    walk((), value, 0)
    return list(reached.values())


def random_value(rng, depth):
    kind = rng.random()
    if depth and kind < 0.4:
        return {rng.choice(["a", "b", "sku", "a b", "A", "1"]): random_value(rng, depth - 1) for _ in range(rng.randint(0, 3))}
    if depth and kind < 0.7:
        return [random_value(rng, depth - 1) for _ in range(rng.randint(0, 3))]
    return rng.choice([None, True, 1, 2.5, "x", "", "é\"\n", 10**20])


def canonical(rows):
    return Counter((i, path, json.dumps(value, sort_keys=True)) for i, path, value in rows)


@pytest.mark.parametrize("searched", [
    ["$", "$.a", "$.*", "$[*]", "$[1]", '$."a b"', "$.a[*].b", "$[*][*].*"],
    ["$**.sku", "$.a**.b", "$**[0]", "$**.a**.a", "$**", "$.b"],
])
def test_paths_match_brute_force(spark, searched):
    rng = random.Random(9)
    values = [random_value(rng, 9) for _ in range(150)]
    deep = 1
    for _ in range(20):
        deep = {"sku": [deep, 2]}
    values += [deep, {}, [], None]
    rows = spark.createDataFrame([(i, json.dumps(v)) for i, v in enumerate(values)], "i int, text string").repartition(4)
    parsed = rows.select("i", F.parse_json("text").alias("data"))
    got = canonical((r.i, r.path, json.loads(r.value)) for r in paths.find_values(parsed, "data", searched).collect())
    assert got == canonical((i, path, x) for i, v in enumerate(values) for path in searched for x in found_by(path, v))


@pytest.mark.parametrize("path", ["", "a", "$.", "$a", "$[x]", "$.a[", "$..a"])
def test_malformed_paths_are_errors(path):
    with pytest.raises(ValueError):
        paths.parse_path(path)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_values_by_path_of_all_topics(spark, data_root, where):
    folder = f"{data_root}/{where}"
    expected = []
    for r in pq.read_table(f"{folder}/bus_messages.parquet").to_pandas().itertuples():
        try:
            value = json.loads(r.value.decode(), parse_constant=lambda name: 1 / 0)
        except (ValueError, AttributeError, ZeroDivisionError):
            continue
        expected += [((r.topic, r.partition, r.offset), path, x) for path in feed_plans.ITEM_PATHS for x in found_by(path, value)]
    got = feed_plans.find_values_by_path(spark, folder).collect()
    assert canonical(((r.topic, r.partition, r.offset), r.path, json.loads(r.value)) for r in got) == canonical(expected)
    assert expected


# Nested schemas


def violations(value, schema, names=()):
    kinds = {"object": dict, "array": list, "string": str, "boolean": bool}
    kind, found = schema.get("type"), []
    if kind == "number":
        fits = isinstance(value, (int, float)) and not isinstance(value, bool)
    else:
        fits = doc_model.is_int(value) if kind == "integer" else kind is None or isinstance(value, kinds[kind])
    if not fits:
        return ["type:" + ".".join(names)]
    for name in {*schema.get("required", []), *schema.get("properties", {})} if isinstance(value, dict) else ():
        if name in value:
            found += violations(value[name], schema.get("properties", {}).get(name, {}), (*names, name))
        elif name in schema.get("required", []):
            found.append("missing:" + ".".join([*names, name]))
    return sorted(found)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_profiles_match_their_schema(spark, data_root, where, scratch):
    folder = f"{data_root}/{where}"
    docs = doc_model.collection(pq.read_table(f"{folder}/profile_docs.parquet").to_pandas())
    expected = {i: violations(doc, document_plans.CONTACT_SCHEMA) for i, (doc, _, _) in docs.items()}
    got = document_plans.validate_profiles_by_schema(spark, folder, output=f"{scratch}/strict").collect()
    assert {r["_id"]: r.violations for r in got} == expected and all(r.valid == (not r.violations) for r in got)
    assert spark.read.parquet(f"{scratch}/strict/rejected").count() == sum(map(bool, expected.values())) > 0
    off = document_plans.validate_profiles_by_schema(spark, folder, level="off", output=f"{scratch}/off")
    assert {(r.valid, len(r.violations)) for r in off.collect()} == {(True, 0)}


def test_schemas_match_brute_force(spark):
    schema = {
        "type": "object",
        "required": ["a", "it's"],
        "properties": {
            "a": {"type": "object", "required": ["b"], "properties": {"a": {"type": "integer"}, "b": {"required": ["sku"]}}},
            "sku": {"type": "array"},
            "b": {"type": "number"},
            "a b": {"type": "boolean"},
        },
    }
    rng = random.Random(4)
    values = [random_value(rng, 4) for _ in range(300)] + [{"it's": 1, "a": {"b": {"sku": None}}}]
    rows = spark.createDataFrame([(i, json.dumps(v)) for i, v in enumerate(values)], "i int, text string")
    checked = D.validate_by_schema(rows.select("i", F.parse_json("text").alias("doc")), schema)
    assert {r.i: r.violations for r in checked.select("i", "violations").collect()} == {
        i: violations(v, schema) for i, v in enumerate(values)
    }
    for wrong in ({"type": "text"}, {"minimum": 1}):
        with pytest.raises(ValueError):
            D.validate_by_schema(rows, wrong)
    with pytest.raises(ValueError):
        D.validate_by_schema(rows, schema, level="loose")
