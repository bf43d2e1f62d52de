"""Message payloads: decoding JSON values into typed rows and encoding rows as JSON.

Messages carry the columns a Kafka source delivers (``key, value, topic, partition, offset,
timestamp``). Decoding is permissive, as a JSON reader on a live topic must be: bad JSON gives
null fields rather than a failed job, and each row is marked with why it cannot be used.
All of it is native expressions, so the same code runs on a batch table or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from riskstream.functions.json import as_bigint, as_double, as_string, at, read_json, read_object
from riskstream.operators.common import evaluate_once
from riskstream.schemas import TXN_COLUMNS, TXN_SCHEMA

# Why a transaction message cannot be used, in the order the checks apply.
REJECT_BAD_JSON = "bad_json"
REJECT_NO_TXN_ID = "no_txn_id"
REJECT_NO_AMOUNT = "no_amount"


# Seconds from 1970 to the end of the last year that a timestamp can hold in full, 294,246.
LAST_SECOND = 9_223_339_708_800


def message_text(value: Column) -> Column:
    """The message value as text (a binary value is read as UTF-8)."""
    return value.cast("string")


def _member(data: Column, name: str, kind: DataType) -> Column:
    """A member of a JSON object with the type asked for; null if it is missing or has another."""
    value = at(data, f"$.{name}")
    if isinstance(kind, StringType):
        return as_string(value)
    return as_double(value) if isinstance(kind, DoubleType) else as_bigint(value).try_cast(kind)


def decode_messages(df: DataFrame, schema: StructType, keep: list[str] | None = None) -> DataFrame:
    """Text, double and integer columns from JSON payloads. A value that is not exactly one JSON
    object gives nulls, and so does a member of another JSON type: a number is not text."""
    keep = keep or []
    decoded = evaluate_once(
        df.select(*keep, *([] if "value" in keep else ["value"])),
        _data=read_object(message_text(F.col("value")), allow_nan=True),
    )
    return decoded.select(*keep, *[_member(F.col("_data"), f.name, f.dataType).alias(f.name) for f in schema.fields])


def decode_transactions(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Transaction messages as the nine typed fields plus ``reject_reason``.

    ``reject_reason`` is null for a usable row, else 'bad_json' (null value, invalid UTF-8, or not
    exactly one JSON object), 'no_txn_id' (missing or not text), or 'no_amount' (missing, NaN or not
    a number). A bare NaN literal is read as a number; text fields are kept exactly, and a field of
    another JSON type is null.
    """
    keep = ["partition", "offset"] if keep is None else keep
    text = message_text(F.col("value"))
    df = evaluate_once(
        messages.select(*keep, *([] if "value" in keep else ["value"])),
        _data=F.when(F.is_valid_utf8(text), read_object(text, allow_nan=True)),
    )
    fields = evaluate_once(
        df.select(*keep, F.col("_data").isNull().alias("_bad"), "_data"),
        **{f"_{f.name}": _member(F.col("_data"), f.name, f.dataType) for f in TXN_SCHEMA.fields},
    )
    reason = (
        F.when(F.col("_bad"), F.lit(REJECT_BAD_JSON))
        .when(F.col("_txn_id").isNull(), F.lit(REJECT_NO_TXN_ID))
        .when(F.col("_amount").isNull() | F.isnan("_amount"), F.lit(REJECT_NO_AMOUNT))
    )
    return fields.select(*keep, *[F.col(f"_{c}").alias(c) for c in TXN_COLUMNS], reason.alias("reject_reason"))


def usable(decoded: DataFrame) -> DataFrame:
    """Decoded transactions that can be scored and stored."""
    return decoded.filter(F.col("reject_reason").isNull())


def reject_report(decoded: DataFrame) -> DataFrame:
    """Unusable messages counted by reason; usable messages give no row."""
    return (
        decoded.filter(F.col("reject_reason").isNotNull())
        .groupBy(F.col("reject_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def conflicting_ids(usable_txns: DataFrame) -> DataFrame:
    """Ids delivered with more than one different payload.

    Two aggregations, both partial before their shuffle: first per (id, payload), then per id.
    A hot id therefore never gathers its raw messages in one task.
    """
    payload = [c for c in TXN_COLUMNS if c != "txn_id"]
    per_version = usable_txns.groupBy("txn_id", *payload).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy("txn_id")
        .agg(F.sum("_n").alias("messages"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("versions") > 1)
    )


def encode_messages(df: DataFrame, topic: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """One keyless JSON message per row; null columns are written as JSON null, not left out."""
    cols = columns or df.columns
    value = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    out = df.select(F.lit(None).cast("binary").alias("key"), value.alias("value"))
    if topic is not None:
        out = out.select(F.lit(topic).alias("topic"), "key", "value")
    return out


def publish_json(df: DataFrame, sink, topic: str) -> DataFrame:
    """Send each row as one keyless JSON message on ``topic`` (nulls as JSON null) to a
    :class:`riskstream.sources.messages.TopicSink`; returns the messages sent."""
    from riskstream.sources.messages import write_messages

    sent = encode_messages(df, topic=topic)
    write_messages(sent, sink)
    return sent


def route_to_jsonl(df: DataFrame, routes: dict[str, str], path: str) -> DataFrame:
    """Append each message to its topic's JSON-lines folder ``<path>/route=<route>``, one
    message per line as received (compact JSON). Messages of unrouted topics, and values that
    are not exactly one JSON value, are returned as rejects; nothing else is returned."""
    route = F.create_map(*[F.lit(x) for kv in routes.items() for x in kv])[F.col("topic")]
    text = message_text(F.col("value"))
    parsed = read_json(text)
    ok = route.isNotNull() & F.coalesce(F.is_valid_utf8(text), F.lit(False)) & parsed.isNotNull()
    tagged = evaluate_once(df, route=route, _ok=ok, _line=F.to_json(parsed))
    (
        tagged.filter("_ok")
        .repartitionByRange("route", "partition", "offset")
        .sortWithinPartitions("route", "partition", "offset")
        .select(F.col("_line").alias("value"), "route")
        .write.mode("append")
        .partitionBy("route")
        .text(path)
    )
    return tagged.filter(~F.col("_ok")).drop("_ok", "_line")


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """Seconds since 1970-01-01 UTC (possibly fractional) as a zone-less timestamp, to the
    microsecond, independent of the session time zone; null beyond the range of timestamps."""
    days = F.floor(F.when(F.abs(seconds) < LAST_SECOND, seconds) / 86400)
    rest = (seconds - days * 86400).cast("decimal(18,6)")
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), rest)
