"""Property tests: transforms against small plain-Python models, on generated inputs."""

import json
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskstream.operators import documents as D
from riskstream.operators import keyed, text

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

# Generated reply lines mix labels, colons, case, padding and line breaks (made up for the test).
LINE = st.text(alphabet="ReasonMitigato: *-\tx1", max_size=24)
REPLY = st.one_of(st.none(), st.lists(LINE, max_size=5).map(lambda ls: "\r\n".join(ls)),
                  st.lists(LINE, max_size=5).map(lambda ls: "\n".join(ls)))


ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.text(alphabet="xyz", max_size=2)), max_size=15)


@SETTINGS
@given(ROWS, ROWS)
def test_keyed_writes_match_model(spark, stored, incoming):
    target_rows = {}
    for k, v in stored:
        if k is not None and k not in target_rows:
            target_rows[k] = v
    target = spark.createDataFrame(list(target_rows.items()), "k string, v string")
    rows = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(incoming)], "k string, v string, o int")
    first, last = dict(target_rows), dict(target_rows)
    seen = set()
    for k, v in incoming:
        if k is None:
            continue
        if k not in target_rows and k not in seen:
            first[k] = v
        seen.add(k)
        last[k] = v
    got_first = dict(tuple(r) for r in keyed.insert_ignore(target, rows, "k", ["o"]).collect())
    got_last = dict(tuple(r) for r in keyed.upsert(target, rows, "k", ["o"]).collect())
    assert got_first == first and got_last == last


WORD = st.text(alphabet="abAB!", min_size=1, max_size=3)
SPACE = st.sampled_from([" ", "\t", " ", "　", "\x1f", "  "])


@SETTINGS
@given(st.lists(st.lists(st.tuples(WORD, SPACE), max_size=4), min_size=1, max_size=10), st.lists(WORD, min_size=1, max_size=3))
def test_lexicon_filter_matches_model(spark, lines, words):
    texts = ["".join(w + s for w, s in line) for line in lines]
    lexicon = {w.lower() for w in words}
    lex = spark.createDataFrame([(w,) for w in sorted(lexicon)], "word string")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    got = [r.i for r in text.filter_lexicon(df, "value", lex).orderBy("i").collect()]
    assert got == [i for i, t in enumerate(texts) if set(t.lower().split()) & lexicon]


JSON_VALUE = st.recursive(
    st.one_of(st.none(), st.integers(-5, 5), st.text(alphabet=string.ascii_lowercase, max_size=2)),
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.sampled_from("abc"), inner, max_size=3)),
    max_leaves=6,
)
OBJECT = st.dictionaries(st.sampled_from("abcd"), JSON_VALUE, max_size=4)


def merge_patch(target, patch):
    if not isinstance(patch, dict):
        return patch
    out = dict(target) if isinstance(target, dict) else {}
    for k, v in patch.items():
        if v is None:
            out.pop(k, None)
        else:
            out[k] = merge_patch(out.get(k), v)
    return out


@SETTINGS
@given(st.lists(OBJECT, min_size=1, max_size=6), OBJECT)
def test_merge_patch_matches_model(spark, docs, patch):
    bodies = [json.dumps({"_id": str(i), **d}) for i, d in enumerate(docs)]
    import datetime

    raw = spark.createDataFrame([(datetime.datetime(2026, 1, 1), b) for b in bodies], "received_at timestamp_ntz, body string")
    from pyspark.sql import functions as F

    got = D.merge_patch(D.collection(raw), F.lit(True), patch).select("_id", F.to_json("doc").alias("j")).collect()
    got = {r["_id"]: json.loads(r.j) for r in got}
    exp = {str(i): merge_patch({"_id": str(i), **d}, patch) for i, d in enumerate(docs)}
    assert got == exp
