"""Quality rules for documents and for the hosts that they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.llm.storage import Workspace

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
#: A host is rejected when more than this share of its documents is expected to fail.
MAX_HOST_FAILURES = 0.5
PRIOR_DOCS = 10


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id, source`` and, as bigint, ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words`` of every row's whole text.

    Words are runs without ASCII white space. ``word_chars`` are their characters; ``n_symbols``
    counts ``# * $ % & | < >``; ``n_dup_lines`` lines that hold a word and equal an earlier line;
    ``n_repeat_words`` words in any run of eight words that the text has twice or more. A null text
    has none of these.

    Runs of words are compared by 64-bit hashes that are built up from those of half the length.
    Texts in which two agree are looked at once more: sorted with their positions, equal hashes
    are neighbours.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    step = docs.select(
        "doc_id",
        "source",
        F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)).alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        lines.alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    step = step.select(
        "doc_id",
        "source",
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
        F.transform("words", lambda word: F.xxhash64(word)).alias("runs"),
    )
    length = 1
    while length < WINDOW_WORDS:
        later = F.slice("runs", length + 1, F.greatest(F.size("runs"), F.lit(1)))
        step = step.withColumn("runs", F.zip_with("runs", later, lambda a, b: F.xxhash64(a, b)))
        length *= 2
    whole = F.greatest(F.col("n_words") - (WINDOW_WORDS - 1), F.lit(0)).cast("int")
    step = step.withColumn("runs", F.slice("runs", F.lit(1), whole))
    placed = F.transform("runs", lambda run, at: F.struct(run.alias("run"), at.alias("at")))
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    step = step.withColumn("runs", F.when(repeats, F.sort_array(placed)))
    twice = F.filter(
        "runs",
        lambda x, i: (F.get("runs", i - 1)["run"] == x["run"]) | F.coalesce(F.get("runs", i + 1)["run"] == x["run"], F.lit(False)),
    )
    step = step.withColumn("runs", F.sort_array(F.transform(twice, lambda x: x["at"])))
    start = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("words"))
    covered = F.aggregate(
        "runs",
        start,
        lambda done, at: F.struct(
            at.alias("last"), (done["words"] + F.least(F.lit(WINDOW_WORDS), at - done["last"])).alias("words")
        ),
        lambda done: done["words"],
    )
    return step.select("doc_id", "source", *counts, F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def host_failure_rates(verdicts: DataFrame) -> DataFrame:
    """``source, failure_rate`` from ``source, failed``: the share of failing documents, drawn
    towards that of all hosts the more the fewer documents a host has.

    The beta prior has the mean and variance of the hosts' own rates, and weighs no less than
    ``PRIOR_DOCS`` documents, so that a few failures do not condemn a small host. Hosts that all agree
    pull each other as strongly as one more host with the documents of all; rows without a source are
    not a host.
    """
    hosts = verdicts.where("source is not null").groupBy("source")
    hosts = hosts.agg(F.count("*").alias("docs"), F.sum(F.col("failed").cast("double")).alias("failures"))
    rates = F.col("failures") / F.col("docs")
    mean, spread, docs = hosts.agg(F.avg(rates), F.var_samp(rates), F.sum("docs")).first()
    if mean is None:
        return hosts.select("source", F.lit(0.0).alias("failure_rate"))
    strength = min(docs, max(mean * (1 - mean) / spread - 1, PRIOR_DOCS)) if spread else docs
    rate = (F.col("failures") + mean * strength) / (F.col("docs") + strength)
    return hosts.select("source", rate.alias("failure_rate"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """The measures of ``text_measures`` with ``base_failed`` (too few words, or too many of them in
    repeated runs), the ``host_failure_rate`` of the document's source, and ``kept``: neither the
    document nor its host fails. A document without a source is judged by itself. A source with very
    many documents adds one partial row per task, and Spark splits its side of the join if the
    hosts are too many to broadcast."""
    short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    work = Workspace(docs.sparkSession, "quality")
    judged = work.store(text_measures(docs).withColumn("base_failed", short | repetitive))
    hosts = work.store(host_failure_rates(judged.select("source", F.col("base_failed").alias("failed"))))
    host_failed = F.coalesce(F.col("failure_rate") > MAX_HOST_FAILURES, F.lit(False))
    return judged.join(hosts, "source", "left").select(
        *[c for c in judged.columns if c != "source"],
        (~F.col("base_failed") & ~host_failed).alias("kept"),
        F.col("failure_rate").alias("host_failure_rate"),
    )
