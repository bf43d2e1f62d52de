"""Message topics.

A topic is read either from Kafka (``format="kafka"`` with its bootstrap servers) or from a
folder of Parquet files with the same columns Kafka delivers (``key, value, topic, partition,
offset, timestamp``), which is how recorded topics are kept and replayed. Both give the same
DataFrame, so every job downstream is the same code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The record layout of a message topic (as a Kafka source delivers it).
MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)


@dataclass
class TopicSource:
    """Where topics live: ``kind`` is 'kafka' (``location`` = bootstrap servers) or 'files'
    (``location`` = a folder or file of Parquet message records)."""

    kind: str
    location: str
    options: dict[str, str] = field(default_factory=dict)
    files_per_batch: int | None = None


def _file_records(spark: SparkSession, source: TopicSource, stream: bool) -> DataFrame:
    if stream:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if source.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", source.files_per_batch)
        for k, v in source.options.items():
            reader = reader.option(k, v)
        df = reader.parquet(source.location)
    else:
        df = spark.read.options(**source.options).parquet(source.location)
    # Spark's Parquet reader may give zone-less times; topics carry instants.
    return df.select(
        "topic", "partition", "offset", F.col("timestamp").cast("timestamp").alias("timestamp"), "key", "value"
    )


def read_topics(
    spark: SparkSession,
    source: TopicSource,
    topics: list[str],
    start: str = "earliest",
    stream: bool = True,
) -> DataFrame:
    """Read several topics as one DataFrame (a stream by default), keeping the topic name."""
    if source.kind == "kafka":
        reader = spark.readStream if stream else spark.read
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", source.location)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", start)
        )
        for k, v in source.options.items():
            reader = reader.option(k, v)
        return reader.load().select("topic", "partition", "offset", "timestamp", "key", "value")
    if source.kind != "files":
        raise ValueError(f"unknown topic source kind {source.kind!r}")
    # A recorded topic is read whole, which is the earliest offset; filtering on the topic
    # column reaches the Parquet scan.
    return _file_records(spark, source, stream).filter(F.col("topic").isin(topics))


def read_topic(
    spark: SparkSession, source: TopicSource, topic: str, start: str = "latest", stream: bool = True
) -> DataFrame:
    """Subscribe to one topic. A recorded (file) topic is always read from its start."""
    return read_topics(spark, source, [topic], start=start, stream=stream)


@dataclass
class TopicSink:
    """Where messages go: 'kafka' (``location`` = bootstrap servers) or 'files' (a Parquet folder
    of ``topic, key, value`` records)."""

    kind: str
    location: str
    options: dict[str, str] = field(default_factory=dict)


def write_messages(messages: DataFrame, sink: TopicSink) -> None:
    """Write a batch of ``topic, key, value`` messages to the sink (appending)."""
    if sink.kind == "kafka":
        (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", sink.location)
            .options(**sink.options)
            .save()
        )
    elif sink.kind == "files":
        messages.write.mode("append").options(**sink.options).parquet(sink.location)
    else:
        raise ValueError(f"unknown topic sink kind {sink.kind!r}")


def read_line_stream(spark: SparkSession, kind: str, location: str, **options) -> DataFrame:
    """A stream of text lines as ``value string``: from a socket (``kind='socket'``,
    ``location='host:port'``) or from text files arriving in a folder (``kind='text'``)."""
    if kind == "socket":
        host, port = location.rsplit(":", 1)
        return spark.readStream.format("socket").option("host", host).option("port", int(port)).load()
    if kind == "text":
        return spark.readStream.options(**options).text(location)
    raise ValueError(f"unknown line source kind {kind!r}")
