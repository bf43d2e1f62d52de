import pytest

from riskstream.operators import keyed


def test_ensure_creates_missing_and_keeps_existing(spark, scratch):
    from riskstream.schemas import CASE_TABLES

    spark.createDataFrame([("a", 1, 0.5)], "txn_id string, is_risky int, model_confidence double") \
        .write.parquet(f"{scratch}/risk_predictions.parquet")
    first = {r.table_name: r.row_count for r in keyed.ensure_tables(spark, scratch, CASE_TABLES).collect()}
    assert first == {"txn_store": 0, "risk_predictions": 1, "explanations": 0}
    again = {r.table_name: r.row_count for r in keyed.ensure_tables(spark, scratch, CASE_TABLES).collect()}
    assert again == first
    assert spark.read.parquet(f"{scratch}/txn_store.parquet").schema == CASE_TABLES["txn_store"]


def test_unbound_parameter_fails(spark, sf0001):
    from riskstream.operators.sql import run_query

    store = spark.read.parquet(f"{sf0001}/txn_store.parquet")
    with pytest.raises(Exception, match="UNBOUND"):
        run_query(spark, "SELECT * FROM {t} WHERE source_account = :acct AND amount > :missing",
                  {"acct": "AC017"}, t=store).collect()


def test_keyed_rules(spark):
    # Made-up keyed rows for the test.
    target = spark.createDataFrame([("1", "old")], "k string, v string")
    rows = spark.createDataFrame([("1", "a", 1), ("2", "a", 1), ("2", "b", 2), (None, "c", 3)], "k string, v string, o int")
    ins = sorted(tuple(r) for r in keyed.insert_ignore(target, rows, "k", ["o"]).collect())
    assert ins == [("1", "old"), ("2", "a")]
    ups = sorted(tuple(r) for r in keyed.upsert(target, rows, "k", ["o"]).collect())
    assert ups == [("1", "a"), ("2", "b")]
    again = keyed.upsert(keyed.upsert(target, rows, "k", ["o"]), rows, "k", ["o"])
    assert sorted(tuple(r) for r in again.collect()) == ups


def test_first_and_last_picks_aggregate_before_the_shuffle(spark):
    # Made-up rows for the test: one key holds most of them.
    rows = spark.range(5000).selectExpr("CASE WHEN id % 3 = 0 THEN CAST(id AS STRING) ELSE 'hot' END AS k",
                                        "CAST(id AS STRING) AS v", "id AS o")
    target = spark.createDataFrame([], "k string, v string")
    for df in (keyed.insert_ignore(target, rows, "k", ["o"]), keyed.upsert(target, rows, "k", ["o"])):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "partial_min_by" in plan or "partial_max_by" in plan, plan
    assert dict(tuple(r) for r in keyed.insert_ignore(target, rows, "k", ["o"]).collect())["hot"] == "1"
    assert dict(tuple(r) for r in keyed.upsert(target, rows, "k", ["o"]).collect())["hot"] == "4999"


def test_catalog_tables_are_created_once(spark):
    from riskstream.schemas import CASE_TABLES

    schemas = {f"t_{k}": v for k, v in CASE_TABLES.items()}
    first = {r.table_name: r.row_count for r in keyed.ensure_catalog_tables(spark, schemas).collect()}
    assert first == {k: 0 for k in schemas}
    # Made-up row for the test.
    spark.createDataFrame([("x", 1, None)], CASE_TABLES["risk_predictions"]).write.insertInto("t_risk_predictions")
    again = {r.table_name: r.row_count for r in keyed.ensure_catalog_tables(spark, schemas).collect()}
    assert again["t_risk_predictions"] == 1 and spark.table("t_txn_store").schema == CASE_TABLES["txn_store"]


def test_upsert_sends_no_keys_to_the_driver_and_keeps_other_rows(spark):
    # Made-up rows for the test: keys that repeat or are null stay as they are unless replaced.
    target = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "3"), ("b", "3"), (None, "4"), (None, "4")], "k string, v string")
    rows = spark.createDataFrame([("a", "5", 1), ("a", "6", 2), ("c", "7", 1), (None, "8", 1)], "k string, v string, o int")
    merged = keyed.upsert(target, rows, "k", ["o"])
    assert "Broadcast" not in merged._jdf.queryExecution().executedPlan().toString()
    got = sorted(tuple(r) for r in merged.fillna("none").collect())
    assert got == [("a", "6"), ("b", "3"), ("b", "3"), ("c", "7"), ("none", "4"), ("none", "4")]
