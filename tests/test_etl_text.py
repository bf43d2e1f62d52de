import collections
import re

import pyarrow.parquet as pq
import pytest

from riskstream.operators import etl, text
from riskstream.plans import etl as plans
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_sales_matches_sql(spark, data_root, where):
    d = f"{data_root}/{where}"
    assert_same_rows(plans.sales_csv_to_table(spark, d), d, plans.SALES_CSV_TO_TABLE_SQL)


def test_sales_rerun_replaces_table(spark, sf0001):
    first = plans.sales_csv_to_table(spark, sf0001).count()
    assert plans.sales_csv_to_table(spark, sf0001).count() == first
    assert spark.table("sales_filtered").count() == first


def test_sales_amount_rules(spark):
    # Made-up amount texts for the test, including deliberately malformed ones.
    amounts = [" 1500 ", "+1100", "00001200", "1e4", "3000000000", "1000.50", "1000", "1000.00",
               None, "", "abc", "1,250.00", "NaN", "Infinity", "amount", "-2000", "1000.0000000001"]
    df = spark.createDataFrame([(a,) for a in amounts], "amount string")
    kept = [r.amount for r in etl.filter_sales(df, 1000).collect()]
    assert kept == [" 1500 ", "+1100", "00001200", "1e4", "3000000000", "1000.50", "1000.0000000001"]


def test_discount(spark, sf001):
    assert_same_rows(plans.discount_amounts(spark, sf001), sf001, plans.DISCOUNT_AMOUNTS_SQL)
    df = spark.createDataFrame([(200.0,), (None,)], "amount double")
    assert [r.discounted_amount for r in etl.apply_discount(df, "amount", 0.10).collect()] == [180.0, None]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_word_count_matches_python(spark, data_root, where):
    d = f"{data_root}/{where}"
    lines = pq.read_table(f"{d}/config_lines.parquet").to_pandas().line
    expected = collections.Counter(t for l in lines for t in re.split(r"[ \t\n\r\f]+", l) if t)
    exp = sorted(expected.items(), key=lambda kv: kv[0].encode("utf-8"))
    got = [(r.token, r.n) for r in plans.corpus_word_count(spark, d).collect()]
    assert got == exp


def test_word_count_sql(spark, sf001):
    assert_same_rows(plans.corpus_word_count(spark, sf001), sf001, plans.CORPUS_WORD_COUNT_SQL, ordered=True)


def test_word_count_keeps_case_and_punctuation(spark):
    df = spark.createDataFrame([("b B b, b",)], "value string")
    assert [(r.token, r.n) for r in text.word_count(df).collect()] == [("B", 1), ("b", 2), ("b,", 1)]


def test_clean_lexicon(spark, data_root):
    d = f"{data_root}/sf0.01"
    words = pq.read_table(f"{d}/lexicon_words.parquet").to_pandas().word
    expected = {w.strip().lower() for w in words if w.strip()}
    got = [r.word for r in plans.clean_lexicon(spark, d).collect()]
    assert sorted(got) == sorted(expected)
    assert "âne" in got


def test_moderation_rules(spark):
    # Made-up chat lines and word list for the test.
    lex = spark.createDataFrame([("lame",)], "word string")
    lines = ["a: so LAME", "b: lame!", "c:lame", "d: blame", "", "no colon lame", ": lame", "x: y: lame\u3000z",
             "e:\u00a0lame"]
    df = spark.createDataFrame([(l,) for l in lines], "value string")
    alerts = [r.alert for r in text.format_alerts(text.filter_lexicon(df, "value", lex)).collect()]
    assert alerts == [
        '[ALERT] Profanity from a: "a: so LAME"',
        '[ALERT] Profanity from Unknown: "no colon lame"',
        '[ALERT] Profanity from : ": lame"',
        '[ALERT] Profanity from x: "x: y: lame\u3000z"',
        '[ALERT] Profanity from e: "e:\u00a0lame"',
    ]


def test_moderation_join_path_equals_inline(spark, sf001):
    lex = plans.clean_lexicon(spark, sf001)
    chat = spark.read.parquet(f"{sf001}/socket_lines.parquet").filter("channel = 'chat'")
    inline = sorted(r.value for r in text.filter_lexicon(chat, "value", lex).collect())
    joined = sorted(r.value for r in text.filter_lexicon(chat, "value", lex, max_words=1).collect())
    assert inline == joined and len(inline) > 0


def test_squares(spark):
    # Made-up number lines for the test.
    df = spark.createDataFrame([("3 -4 x 4000000000",), (" 007  +7 1.5 9223372036854775808 -9223372036854775808",)], "value string")
    got = [(r.value, int(r.square)) for r in text.explode_squares(df).collect()]
    assert got == [(3, 9), (-4, 16), (4000000000, 16000000000000000000), (7, 49), (7, 49),
                   (-9223372036854775808, 9223372036854775808 ** 2)]
