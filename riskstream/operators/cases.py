"""Case-review queries over the three keyed case tables.

``txn_store`` (one row per transaction), ``risk_predictions`` (one verdict per transaction) and
``explanations`` (one analyst explanation per risky case) are all keyed by ``txn_id``; ids compare
exactly. Every join here is an equi-join on that key, so Spark shuffles both sides on ``txn_id``
(or broadcasts a side that adaptive execution finds small at run time). Key differences are
written as ``left_anti`` joins, which need no null-aware plan and stay correct when a key is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskstream.schemas import TXN_COLUMNS


def filter_risky(predictions: DataFrame) -> DataFrame:
    """Predictions that flag their transaction as risky (``is_risky = 1``)."""
    return predictions.filter(F.col("is_risky") == 1)


def with_predictions(txns: DataFrame, preds: DataFrame) -> DataFrame:
    """Every transaction with ``is_risky`` and ``model_confidence``; nulls where unscored."""
    return txns.select(*TXN_COLUMNS).join(
        preds.select("txn_id", "is_risky", "model_confidence"), "txn_id", "left"
    ).select(*TXN_COLUMNS, "is_risky", "model_confidence")


def risky_transactions(txns: DataFrame, preds: DataFrame) -> DataFrame:
    """Stored transactions whose prediction is risky, with the model's confidence."""
    risky = filter_risky(preds).select("txn_id", "model_confidence")
    return txns.select(*TXN_COLUMNS).join(risky, "txn_id", "inner").select(
        *TXN_COLUMNS, "model_confidence"
    )


def unexplained_ids(preds: DataFrame, expl: DataFrame) -> DataFrame:
    """Ids of risky predictions with no explanation; transactions are not read."""
    return filter_risky(preds).select("txn_id").join(expl.select("txn_id"), "txn_id", "left_anti")


def open_cases(txns: DataFrame, preds: DataFrame, expl: DataFrame) -> DataFrame:
    """Risky stored transactions that have no explanation yet.

    The anti join runs on the (small) risky slice of the predictions before the transaction
    table is touched, so the big join only sees ids that are still open.
    """
    open_ids = (
        filter_risky(preds)
        .select("txn_id", "model_confidence")
        .join(expl.select("txn_id"), "txn_id", "left_anti")
    )
    return txns.select(*TXN_COLUMNS).join(open_ids, "txn_id", "inner").select(
        *TXN_COLUMNS, "model_confidence"
    )


def explained_cases(txns: DataFrame, expl: DataFrame) -> DataFrame:
    """Each explanation with its transaction's time, amount and accounts."""
    return expl.select("txn_id", "risk_reason", "mitigation_suggestion").join(
        txns.select("txn_id", "timestamp", "amount", "source_account", "dest_account"),
        "txn_id",
        "inner",
    ).select(
        "txn_id",
        "timestamp",
        "amount",
        "source_account",
        "dest_account",
        "risk_reason",
        "mitigation_suggestion",
    )


def newest_first() -> list[Column]:
    """Time descending (ISO-8601 text sorts like time), nulls last, ties by id."""
    return [F.col("timestamp").desc_nulls_last(), F.col("txn_id").asc()]


def case_log(txns: DataFrame, expl: DataFrame) -> DataFrame:
    """All explained cases, newest first."""
    return explained_cases(txns, expl).orderBy(*newest_first())


def latest_transactions(txns: DataFrame, preds: DataFrame, n: int = 20) -> DataFrame:
    """The newest ``n`` transactions with their verdicts.

    The top ``n`` is taken before the join (ids are unique in both tables, so the join cannot
    change which rows are newest). The predictions are then cut to those ids with a broadcast
    semi join, whose broadcast side holds at most ``n`` keys; no large table is shuffled.
    """
    top = txns.select(*TXN_COLUMNS).orderBy(*newest_first()).limit(n)
    preds_for_top = preds.select("txn_id", "is_risky", "model_confidence").join(
        F.broadcast(top.select("txn_id")), "txn_id", "left_semi"
    )
    return with_predictions(top, preds_for_top).orderBy(*newest_first())


def lookup_by_key(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose key equals ``value`` exactly; the equality reaches the Parquet scan."""
    return df.filter(F.col(key) == F.lit(value))


def case_lookup(txns: DataFrame, preds: DataFrame, txn_id: str) -> DataFrame:
    """One stored transaction by id with its verdict (zero or one row).

    Both sides are filtered on the id before the join, so only matching row groups are read.
    """
    return with_predictions(
        lookup_by_key(txns, "txn_id", txn_id), lookup_by_key(preds, "txn_id", txn_id)
    )


def fetch_by_ids(txns: DataFrame, ids: DataFrame) -> DataFrame:
    """Full stored rows for a set of ids, in one semi join (repeated ids do not repeat rows)."""
    return txns.select(*TXN_COLUMNS).join(ids.select("txn_id"), "txn_id", "left_semi")


def count_rows(df: DataFrame) -> DataFrame:
    """One row ``n``: the row count (0 for an empty input, never zero rows)."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def risky_cases_by_account(txns: DataFrame, preds: DataFrame, min_cases: int = 2) -> DataFrame:
    """Risky stored transactions summarised per source account, keeping busy accounts.

    The aggregate is partial before its shuffle, so a hot account costs one partial row per
    input partition rather than all its rows in one task.
    """
    risky = txns.select("txn_id", "source_account", "amount", "timestamp").join(
        filter_risky(preds).select("txn_id"), "txn_id", "left_semi"
    )
    return (
        risky.groupBy("source_account")
        .agg(
            F.count(F.lit(1)).alias("risky_cases"),
            F.sum("amount").alias("total_amount"),
            F.max("timestamp").alias("latest"),
        )
        .filter(F.col("risky_cases") >= min_cases)
    )
