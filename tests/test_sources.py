import pyarrow.parquet as pq

from riskstream.sources.messages import TopicSource, read_topics
from riskstream.sources.text import load_lexicon, read_corpus


def test_recorded_topics_read_as_batch_and_stream(spark, sf001, scratch):
    source = TopicSource("files", f"{sf001}/bus_messages.parquet")
    topics = ["ecom-inventory", "logs"]
    batch = read_topics(spark, source, topics, stream=False)
    pdf = pq.read_table(f"{sf001}/bus_messages.parquet").to_pandas()
    assert batch.count() == int(pdf.topic.isin(topics).sum())
    assert batch.columns == ["topic", "partition", "offset", "timestamp", "key", "value"]
    folder = TopicSource("files", f"{scratch}/topic", files_per_batch=1)
    spark.read.parquet(f"{sf001}/bus_messages.parquet").repartition(3).write.parquet(f"{scratch}/topic")
    stream = read_topics(spark, folder, topics)
    assert stream.isStreaming
    q = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck") \
        .trigger(availableNow=True).start(f"{scratch}/out")
    q.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == batch.count()
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) == 3


def test_corpus_and_lexicon_files(spark, scratch):
    import os

    os.makedirs(f"{scratch}/corpus/sub")
    # Made-up settings files and word list for the test.
    with open(f"{scratch}/corpus/a.xml", "w") as f:
        f.write("<name>x</name>\n\tvalue  one\n")
    with open(f"{scratch}/corpus/sub/b.txt", "w") as f:
        f.write("License, License.\n")
    lines = sorted(r.value for r in read_corpus(spark, f"{scratch}/corpus").collect())
    assert lines == ["\tvalue  one", "<name>x</name>", "License, License."]
    with open(f"{scratch}/words.txt", "w") as f:
        f.write(" Moron\nmoron\n\t\n ÂNE \n")
    assert sorted(r.word for r in load_lexicon(spark, f"{scratch}/words.txt").collect()) == ["moron", "âne"]


def test_topic_and_line_streams(spark, sf0001, scratch):
    from riskstream.sources.messages import TopicSource, read_line_stream, read_topic

    source = TopicSource("files", f"{sf0001}/bus_messages.parquet")
    logs = read_topic(spark, source, "logs", stream=False)
    bus = spark.read.parquet(f"{sf0001}/bus_messages.parquet")
    assert logs.count() == bus.filter("topic = 'logs'").count() > 0
    # Made-up lines for the test.
    spark.createDataFrame([("one",), ("two  ",), ("",)], "value string").coalesce(1).write.text(f"{scratch}/lines")
    query = read_line_stream(spark, "text", f"{scratch}/lines").writeStream.trigger(availableNow=True)
    query.option("checkpointLocation", f"{scratch}/checkpoint").start(f"{scratch}/out").awaitTermination()
    assert sorted(r.value for r in spark.read.parquet(f"{scratch}/out").collect()) == ["", "one", "two  "]
