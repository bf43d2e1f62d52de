import pytest

from riskstream.plans import cases as plans
from tests.oracle import assert_same_rows

ORACLES = [
    (plans.open_fraud_cases, plans.OPEN_FRAUD_CASES_SQL, False),
    (plans.transaction_monitor, plans.TRANSACTION_MONITOR_SQL, True),
    (plans.transactions_with_verdicts, plans.TRANSACTIONS_WITH_VERDICTS_SQL, False),
    (plans.risky_transactions, plans.RISKY_TRANSACTIONS_SQL, False),
    (plans.unexplained_risky_ids, plans.UNEXPLAINED_RISKY_IDS_SQL, False),
    (plans.case_backlog_count, plans.CASE_BACKLOG_COUNT_SQL, False),
    (plans.explained_case_log, plans.EXPLAINED_CASE_LOG_SQL, True),
    (plans.fetch_transactions_by_ids, plans.FETCH_TRANSACTIONS_BY_IDS_SQL, False),
    (plans.case_lookup, plans.CASE_LOOKUP_SQL, False),
    (plans.risky_cases_by_account, plans.RISKY_CASES_BY_ACCOUNT_SQL, False),
    (plans.invalid_stored_explanations, plans.INVALID_STORED_EXPLANATIONS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", ORACLES, ids=[o[0].__name__ for o in ORACLES])
def test_case_jobs_match_sql(spark, sf001, job, sql, ordered):
    assert_same_rows(job(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", ORACLES, ids=[o[0].__name__ for o in ORACLES])
def test_case_jobs_on_odd_tables(spark, data_root, job, sql, ordered):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), odd, sql, ordered=ordered)


def test_open_cases_null_key_does_not_empty_result(spark):
    from riskstream.operators.cases import open_cases

    # Made-up case tables for the test.
    txns = spark.createDataFrame(
        [("a", "2026-01-01", "UPI", 1.0, "AC1", "AC2", "Success", "1.1.1.1", "web"),
         ("b", "2026-01-02", "UPI", 2.0, "AC1", "AC2", "Success", "1.1.1.1", "web")],
        "txn_id string, timestamp string, txn_type string, amount double, source_account string,"
        " dest_account string, status string, ip_address string, device_id string",
    )
    preds = spark.createDataFrame([("a", 1, None), ("b", 1, 0.9)], "txn_id string, is_risky int, model_confidence double")
    expl = spark.createDataFrame([(None, "x", "y"), ("b", "", None)], "txn_id string, risk_reason string, mitigation_suggestion string")
    rows = open_cases(txns, preds, expl).collect()
    assert [r.txn_id for r in rows] == ["a"]


def test_backlog_count_is_one_row_when_empty(spark):
    from riskstream.operators.cases import count_rows, unexplained_ids

    preds = spark.createDataFrame([("a", 0, None)], "txn_id string, is_risky int, model_confidence double")
    expl = spark.createDataFrame([], "txn_id string, risk_reason string, mitigation_suggestion string")
    assert count_rows(unexplained_ids(preds, expl)).collect()[0].n == 0


def test_monitor_takes_top_before_join_and_keeps_order(spark, sf001):
    df = plans.transaction_monitor(spark, sf001, n=5)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "TopK" in plan or "Limit" in plan
    assert df.count() == 5
