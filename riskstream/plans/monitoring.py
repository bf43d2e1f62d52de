"""Monitoring jobs: how late the transaction feed delivers, and daily risk exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.functions.json import read_json
from riskstream.operators import messages
from riskstream.operators.common import evaluate_once
from riskstream.streaming.jobs import SHOP_ROUTES
from riskstream.operators.cases import with_predictions
from riskstream.sources.tables import read_table, spread


def delivery_lag(feed: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per topic partition of a transaction feed: messages, usable messages, the offset range,
    the largest lag of a usable message's payload time behind its broker time (seconds), and
    how many usable messages lag by more than ``late_after_seconds``. Payload times are ISO-8601
    text with or without a fraction; unreadable times take no part in the lag figures.
    A partial aggregate per partition, so a hot partition is no harder than a cold one."""
    decoded = messages.decode_transactions(
        feed.withColumnRenamed("timestamp", "broker_time"), keep=["topic", "partition", "offset", "broker_time"]
    )
    payload_time = F.col("timestamp").try_cast("timestamp_ntz")
    broker_time = F.col("broker_time").cast("timestamp_ntz")
    ok = F.col("reject_reason").isNull()
    lag = F.when(ok, F.timestamp_diff("MICROSECOND", payload_time, broker_time) / F.lit(1e6))
    return (
        decoded.withColumn("_lag", lag)
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(ok, 1)).alias("usable"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.max("_lag").alias("max_lag_seconds"),
            F.count(F.when(F.col("_lag") > late_after_seconds, 1)).alias("late_messages"),
        )
    )


def feed_delivery_lag(spark: SparkSession, data_dir: str, late_after_seconds: float = 3600.0) -> DataFrame:
    """Delivery lag of the recorded transaction feed, per topic partition."""
    return delivery_lag(spread(read_table(spark, data_dir, "txn_feed")), late_after_seconds)


def daily_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day of the stored transaction time (the date part of the ISO text; null
    for a missing time): stored transactions, scored ones, risky ones, and the summed amount
    of the risky ones (null when none has an amount)."""
    rows = with_predictions(read_table(spark, data_dir, "txn_store"), read_table(spark, data_dir, "risk_predictions"))
    risky = F.col("is_risky") == 1
    return (
        rows.withColumn("day", F.substring("timestamp", 1, 10))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count("is_risky").alias("scored"),
            F.count(F.when(risky, 1)).alias("risky"),
            F.sum(F.when(risky, F.col("amount"))).alias("risky_amount"),
        )
    )


DAILY_RISK_EXPOSURE_SQL = """
SELECT substr(t.timestamp, 1, 10) AS day, count(*)::BIGINT AS transactions,
       count(p.is_risky)::BIGINT AS scored,
       count(CASE WHEN p.is_risky = 1 THEN 1 END)::BIGINT AS risky,
       sum(CASE WHEN p.is_risky = 1 THEN t.amount END) AS risky_amount
FROM txn_store t LEFT JOIN risk_predictions p ON t.txn_id = p.txn_id
GROUP BY substr(t.timestamp, 1, 10)
"""


def archive_counts(bus: DataFrame, routes: dict[str, str]) -> DataFrame:
    """Per route and topic partition of the routed topics: messages, how many the archive keeps
    (exactly one JSON value, valid UTF-8) and rejects, and the offset range, the figures an
    archive run is reconciled against. One partial aggregate; the parse runs once per row."""
    route = F.create_map(*[F.lit(x) for kv in routes.items() for x in kv])[F.col("topic")]
    text = messages.message_text(F.col("value"))
    routed = bus.filter(F.col("topic").isin(list(routes)))
    ok = F.is_valid_utf8(text) & read_json(text).isNotNull()
    flagged = evaluate_once(routed.select(route.alias("route"), "topic", "partition", "offset", "value"), _ok=F.coalesce(ok, F.lit(False)))
    return flagged.groupBy("route", "topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_ok"), 1)).alias("archived"),
        F.count(F.when(~F.col("_ok"), 1)).alias("rejected"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def archive_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive reconciliation for the shop topics of the message bus."""
    return archive_counts(spread(read_table(spark, data_dir, "bus_messages")), SHOP_ROUTES)
