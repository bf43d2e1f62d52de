"""Case-review jobs over txn_store, risk_predictions and explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.functions.replies import is_valid_reason
from riskstream.operators import cases
from riskstream.operators.groups import linked_groups
from riskstream.sources.tables import read_table

# A stored id used when case_lookup is called without one.
DEFAULT_LOOKUP_ID = "TX1006000034"


def _case_tables(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "txn_store"),
        read_table(spark, data_dir, "risk_predictions"),
        read_table(spark, data_dir, "explanations"),
    )


def open_fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions flagged risky that have no stored explanation yet."""
    txns, preds, expl = _case_tables(spark, data_dir)
    return cases.open_cases(txns, preds, expl)


OPEN_FRAUD_CASES_SQL = """
SELECT t.*, p.model_confidence
FROM txn_store t JOIN risk_predictions p ON t.txn_id = p.txn_id
WHERE p.is_risky = 1
  AND NOT EXISTS (SELECT 1 FROM explanations e WHERE e.txn_id = t.txn_id)
"""


def transaction_monitor(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The newest ``n`` stored transactions with their verdict and confidence."""
    txns, preds, _ = _case_tables(spark, data_dir)
    return cases.latest_transactions(txns, preds, n)


TRANSACTION_MONITOR_SQL = """
SELECT t.*, p.is_risky, p.model_confidence
FROM txn_store t LEFT JOIN risk_predictions p ON t.txn_id = p.txn_id
ORDER BY t.timestamp DESC NULLS LAST, t.txn_id ASC
LIMIT 20
"""


def transactions_with_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored transaction with its verdict and confidence, null where unscored."""
    txns, preds, _ = _case_tables(spark, data_dir)
    return cases.with_predictions(txns, preds)


TRANSACTIONS_WITH_VERDICTS_SQL = """
SELECT t.*, p.is_risky, p.model_confidence
FROM txn_store t LEFT JOIN risk_predictions p ON t.txn_id = p.txn_id
"""


def risky_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions flagged risky, explained or not."""
    txns, preds, _ = _case_tables(spark, data_dir)
    return cases.risky_transactions(txns, preds)


RISKY_TRANSACTIONS_SQL = """
SELECT t.*, p.model_confidence
FROM txn_store t JOIN risk_predictions p ON t.txn_id = p.txn_id
WHERE p.is_risky = 1
"""


def unexplained_risky_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of risky predictions with no stored explanation, without reading transactions."""
    _, preds, expl = _case_tables(spark, data_dir)
    return cases.unexplained_ids(preds, expl)


UNEXPLAINED_RISKY_IDS_SQL = """
SELECT p.txn_id FROM risk_predictions p
WHERE p.is_risky = 1
  AND NOT EXISTS (SELECT 1 FROM explanations e WHERE e.txn_id = p.txn_id)
"""


def case_backlog_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of risky predictions still waiting for an explanation (one row)."""
    _, preds, expl = _case_tables(spark, data_dir)
    return cases.count_rows(cases.unexplained_ids(preds, expl))


CASE_BACKLOG_COUNT_SQL = """
SELECT count(*)::BIGINT AS n FROM risk_predictions p
WHERE p.is_risky = 1
  AND NOT EXISTS (SELECT 1 FROM explanations e WHERE e.txn_id = p.txn_id)
"""


def explained_case_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every explained case with its transaction details, newest first."""
    txns, _, expl = _case_tables(spark, data_dir)
    return cases.case_log(txns, expl)


EXPLAINED_CASE_LOG_SQL = """
SELECT e.txn_id, t.timestamp, t.amount, t.source_account, t.dest_account,
       e.risk_reason, e.mitigation_suggestion
FROM explanations e JOIN txn_store t ON e.txn_id = t.txn_id
ORDER BY t.timestamp DESC NULLS LAST, e.txn_id ASC
"""


def fetch_transactions_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full stored rows of every case that was sent to the language model, in one pass."""
    txns = read_table(spark, data_dir, "txn_store")
    ids = read_table(spark, data_dir, "model_replies").select("txn_id")
    return cases.fetch_by_ids(txns, ids)


FETCH_TRANSACTIONS_BY_IDS_SQL = """
SELECT t.* FROM txn_store t
WHERE t.txn_id IN (SELECT txn_id FROM model_replies)
"""


def case_lookup(spark: SparkSession, data_dir: str, id: str = DEFAULT_LOOKUP_ID) -> DataFrame:
    """One case by its exact transaction id, with its verdict (zero or one row)."""
    txns, preds, _ = _case_tables(spark, data_dir)
    return cases.case_lookup(txns, preds, id)


CASE_LOOKUP_SQL = f"""
SELECT t.*, p.is_risky, p.model_confidence
FROM txn_store t LEFT JOIN risk_predictions p ON t.txn_id = p.txn_id
WHERE t.txn_id = '{DEFAULT_LOOKUP_ID}'
"""


def risky_cases_by_account(spark: SparkSession, data_dir: str, min_cases: int = 2) -> DataFrame:
    """Risky stored transactions per source account, for accounts with at least ``min_cases``."""
    txns, preds, _ = _case_tables(spark, data_dir)
    return cases.risky_cases_by_account(txns, preds, min_cases)


RISKY_CASES_BY_ACCOUNT_SQL = """
SELECT t.source_account, count(*)::BIGINT AS risky_cases, sum(t.amount) AS total_amount,
       max(t.timestamp) AS latest
FROM txn_store t JOIN risk_predictions p ON t.txn_id = p.txn_id
WHERE p.is_risky = 1
GROUP BY t.source_account
HAVING count(*) >= 2
"""


def invalid_stored_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored explanations whose reason fails the validity rule (blank or 'not found')."""
    expl = read_table(spark, data_dir, "explanations")
    return expl.filter(~is_valid_reason(F.col("risk_reason"))).select("txn_id", "risk_reason")


INVALID_STORED_EXPLANATIONS_SQL = r"""
SELECT txn_id, risk_reason FROM explanations
WHERE risk_reason IS NULL
   OR regexp_matches(risk_reason, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')
   OR lower(risk_reason) = 'not found'
"""


def linked_risk_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risky transactions in groups that share an address or a pair of accounts, directly or through
    others, with the size of the group and how many of it have no explanation yet."""
    store, verdicts, explained = _case_tables(spark, data_dir)
    risky = cases.risky_transactions(store, verdicts).select("txn_id", "ip_address", "source_account", "dest_account")
    accounts = F.struct("source_account", "dest_account")
    pair = F.when(F.col("source_account").isNotNull() & F.col("dest_account").isNotNull(), F.to_json(accounts))
    groups = linked_groups(risky, "txn_id", [F.col("ip_address"), pair])
    known = explained.select("txn_id", F.lit(True).alias("explained")).distinct()
    groups = groups.join(known, "txn_id", "left")
    sizes = groups.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_cases"), F.count_if(F.col("explained").isNull()).alias("group_open")
    )
    return groups.join(sizes, "group_id").select("txn_id", "group_id", "group_cases", "group_open")
