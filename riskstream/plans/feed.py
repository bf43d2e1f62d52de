"""Jobs over the recorded transaction feed and the message bus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.functions.json import as_bigint, as_string, at, is_array, read_json, read_object
from riskstream.operators import keyed, messages
from riskstream.operators.common import evaluate_once
from riskstream.operators.paths import find_values
from riskstream.schemas import LOG_SCHEMA, TXN_COLUMNS
from riskstream.session import new_job_dir
from riskstream.sources.messages import TopicSink
from riskstream.sources.tables import read_table, spread

FEED_ORDER = ["partition", "offset"]


def decoded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_transactions(spread(read_table(spark, data_dir, "txn_feed")))


def decode_transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed message as typed transaction fields with a reject reason (null if usable)."""
    return decoded_feed(spark, data_dir)


def feed_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable feed messages counted by reason."""
    return messages.reject_report(decoded_feed(spark, data_dir))


def conflicting_feed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered with more than one different payload."""
    return messages.conflicting_ids(messages.usable(decoded_feed(spark, data_dir)))


def merge_feed_into_store(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Insert the feed's transactions into the store; the first row per id wins.

    The result is written to a new folder (never over the store being read) and returned.
    """
    store = read_table(spark, data_dir, "txn_store").select(*TXN_COLUMNS)
    new_rows = messages.usable(decoded_feed(spark, data_dir))
    merged = keyed.insert_ignore(store, new_rows, "txn_id", FEED_ORDER)
    return keyed.write_new(merged, output or new_job_dir(spark, "txn_store"))


def decode_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log messages of the bus as typed rows with an event time from epoch seconds."""
    bus = spread(read_table(spark, data_dir, "bus_messages").filter(F.col("topic") == "logs"))
    decoded = messages.decode_messages(bus, LOG_SCHEMA, keep=["partition", "offset"])
    return decoded.select(
        "partition",
        "offset",
        "log_type",
        messages.epoch_seconds_to_ntz(F.col("timestamp")).alias("event_time"),
        "message",
    )


def publish_store_to_topic(
    spark: SparkSession, data_dir: str, topic: str = "transactions", sink: TopicSink | None = None
) -> DataFrame:
    """Send every stored transaction as one keyless JSON message; returns what was sent."""
    store = read_table(spark, data_dir, "txn_store").select(*TXN_COLUMNS)
    sink = sink or TopicSink("files", new_job_dir(spark, "published"))
    sent = messages.publish_json(store, sink, topic)
    if sink.kind == "files":
        return spark.read.parquet(sink.location).select("topic", "value")
    return sent.select("topic", "value")


def feed_duplicate_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids with a payload that was sent more than once, to tell producer retries from
    conflicting versions. Both aggregates are partial, so a hot id is no harder than others."""
    usable = messages.usable(messages.decode_transactions(spread(read_table(spark, data_dir, "txn_feed"))))
    versions = usable.groupBy(*TXN_COLUMNS).agg(F.count("*").alias("sent"))
    ids = versions.groupBy("txn_id").agg(
        F.sum("sent").alias("messages"),
        F.count("*").alias("versions"),
        (F.sum("sent") - F.count("*")).alias("resends"),
        F.count_if(F.col("sent") > 1).alias("resent_versions"),
    )
    return ids.filter("resends > 0")


def item_demand_and_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units ordered of each shop item beside its last reported stock. The latest message counts, per
    order and per item and warehouse."""
    bus = spread(read_table(spark, data_dir, "bus_messages").filter(F.col("topic").isin("ecom-transactions", "ecom-inventory")))
    parsed = evaluate_once(bus, data=read_object(messages.message_text(F.col("value"))))
    member = lambda name: at(F.col("data"), f"$.{name}")
    latest = F.struct("timestamp", "partition", "offset")

    orders = parsed.select("topic", latest.alias("at"), as_string(member("order_id")).alias("order_id"), member("items").alias("items"))
    orders = orders.filter((F.col("topic") == "ecom-transactions") & F.col("order_id").isNotNull() & is_array(F.col("items")))
    orders = orders.groupBy("order_id").agg(F.max_by("items", "at").alias("items"))
    items = orders.select("order_id", F.explode(F.try_variant_get("items", "$", "array<variant>")).alias("item"))
    items = items.select("order_id", as_string(at(F.col("item"), "$.sku")).alias("sku"), as_bigint(at(F.col("item"), "$.qty")).alias("qty"))
    per_order = items.dropna().groupBy("sku", "order_id").agg(F.sum("qty").alias("qty"))
    demand = per_order.groupBy("sku").agg(F.count("*").alias("orders"), F.sum("qty").alias("units"))

    stock = parsed.select(
        "topic", latest.alias("at"), as_string(member("sku")).alias("sku"), as_string(member("warehouse")).alias("warehouse"),
        as_bigint(member("on_hand")).alias("on_hand"),
    )
    stock = stock.filter("topic = 'ecom-inventory'").dropna().groupBy("sku", "warehouse")
    stock = stock.agg(F.max_by("on_hand", "at").alias("on_hand")).groupBy("sku").agg(F.sum("on_hand").alias("on_hand"))
    zero = F.lit(0).cast("bigint")
    return demand.join(stock, "sku", "full").select(
        "sku", F.coalesce("orders", zero).alias("orders"), F.coalesce("units", zero).alias("units"), "on_hand"
    )


ITEM_PATHS = ["$.items[*].sku", "$.items[*].*", "$**.sku"]


def find_values_by_path(spark: SparkSession, data_dir: str, paths: list[str] | None = None) -> DataFrame:
    """Every value that wildcard paths reach in the messages of all topics, by default the item codes
    and the fields of ordered items. Messages that are not valid JSON have none."""
    bus = spread(read_table(spark, data_dir, "bus_messages")).select("topic", "partition", "offset", "value")
    text = messages.message_text(F.col("value"))
    parsed = evaluate_once(bus, data=F.when(F.is_valid_utf8(text), read_json(text)))
    return find_values(parsed.drop("value"), "data", paths or ITEM_PATHS).select("topic", "partition", "offset", "path", "value")


def stored_rows_contradicted_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions whose last usable message differs from them, with the names of the columns
    that differ. The store keeps the first row of an id, so nothing else shows these corrections."""
    usable = messages.usable(decoded_feed(spark, data_dir)).select("partition", "offset", *TXN_COLUMNS)
    fields = [c for c in TXN_COLUMNS if c != "txn_id"]
    last = keyed.pick_per_key(usable, "txn_id", [*FEED_ORDER, *fields], last=True).alias("sent")
    stored = read_table(spark, data_dir, "txn_store").select(*TXN_COLUMNS).alias("stored")
    differing = [F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"sent.{c}")), F.lit(c)) for c in fields]
    compared = stored.join(last, "txn_id").select("txn_id", "partition", "offset", F.array_compact(F.array(*differing)).alias("differing_fields"))
    return compared.filter(F.size("differing_fields") > 0)
