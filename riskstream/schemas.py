"""Fixed schemas and column lists of the transaction-risk data model."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The nine transaction fields, in stored order.
TXN_COLUMNS = [
    "txn_id",
    "timestamp",
    "txn_type",
    "amount",
    "source_account",
    "dest_account",
    "status",
    "ip_address",
    "device_id",
]

TXN_SCHEMA = StructType(
    [StructField(c, DoubleType() if c == "amount" else StringType()) for c in TXN_COLUMNS]
)

PREDICTION_SCHEMA = StructType(
    [
        StructField("txn_id", StringType()),
        StructField("is_risky", IntegerType()),
        StructField("model_confidence", DoubleType()),
    ]
)

EXPLANATION_SCHEMA = StructType(
    [
        StructField("txn_id", StringType()),
        StructField("risk_reason", StringType()),
        StructField("mitigation_suggestion", StringType()),
    ]
)

# The three keyed case tables.
CASE_TABLES = {
    "txn_store": TXN_SCHEMA,
    "risk_predictions": PREDICTION_SCHEMA,
    "explanations": EXPLANATION_SCHEMA,
}

# Text features of the fraud model, and all model features in the order the model sees them.
CATEGORY_COLUMNS = ["txn_type", "source_account", "dest_account", "status", "ip_address", "device_id"]
FEATURE_COLUMNS = [
    "txn_type",
    "amount",
    "source_account",
    "dest_account",
    "status",
    "ip_address",
    "device_id",
]

# Branch transfer messages: a 32-bit amount, so fractional or quoted amounts decode to null.
BRANCH_SCHEMA = StructType(
    [
        StructField("branch", StringType()),
        StructField("amount", IntegerType()),
        StructField("type", StringType()),
    ]
)

# Stock reports of an item in a warehouse.
STOCK_SCHEMA = StructType(
    [
        StructField("sku", StringType()),
        StructField("warehouse", StringType()),
        StructField("on_hand", LongType()),
    ]
)

# Application log messages with an epoch-seconds time.
LOG_SCHEMA = StructType(
    [
        StructField("log_type", StringType()),
        StructField("timestamp", DoubleType()),
        StructField("message", StringType()),
    ]
)
