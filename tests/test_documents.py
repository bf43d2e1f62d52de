import datetime
import json
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from riskstream.plans import documents as plans
from tests import doc_model as M

WHERE = ["sf0.01", "odd"]


def _coll(d):
    return M.collection(pq.read_table(f"{d}/profile_docs.parquet").to_pandas())


def _by_id(df):
    rows = df.collect()
    out = {r["_id"]: r for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.fixture(scope="module", params=WHERE)
def case(request, data_root):
    d = f"{data_root}/{request.param}"
    return d, _coll(d)


def test_find(spark, case):
    d, coll = case
    got = {k: (r.name, r.age, r.city) for k, r in _by_id(plans.find_profiles(spark, d)).items()}
    exp = {}
    for k, (doc, _, _) in coll.items():
        age = M.loose_int(doc.get("age"))
        name, city = M.text(doc.get("name")), M.text(M.get(doc, "address", "city"))
        if age is not None and 30 <= age <= 40 and (city in ("Lakeside", "Greywater") or (name or "").startswith("Ana ")):
            exp[k] = (name, age, city)
    assert got == exp


def test_project_and_extract(spark, case):
    d, coll = case
    got = _by_id(plans.project_profiles(spark, d))
    assert set(got) == set(coll)
    for k, (doc, _, _) in coll.items():
        r = got[k]
        lst = doc.get("list")
        assert (r.name, r.city, r.list_size) == (M.text(doc.get("name")), M.text(M.get(doc, "address", "city")),
                                                 len(lst) if isinstance(lst, list) else None)
        assert (r.card.name, r.card.age) == (M.text(doc.get("name")), M.integer(doc.get("age")))
    got = _by_id(plans.extract_profile_paths(spark, d))
    for k, (doc, _, _) in coll.items():
        r = got[k]
        lst = doc.get("list")
        first = lst[0] if isinstance(lst, list) and lst else None
        notify = M.get(doc, "prefs", "notify")
        assert r.city == M.text(M.get(doc, "address", "city"))
        assert r.first_item == M.integer(first)
        assert r.items == M.texts(lst)
        assert r.notify == (M.texts(list(notify.values())) if isinstance(notify, dict) else None)
        assert r.scores == M.scores(doc)


def test_contains_and_overlaps(spark, case):
    d, coll = case
    got = _by_id(plans.profiles_containing(spark, d))
    ov = set(_by_id(plans.profiles_overlapping(spark, d)))
    exp_ov = set()
    for k, (doc, _, _) in coll.items():
        lst = doc.get("list")
        has7 = isinstance(lst, list) and any(M.is_int(x) and x == 7 for x in lst)
        addr = doc.get("address")
        lake = isinstance(addr, dict) and addr.get("city") == "Lakeside"
        assert (got[k].list_has_7, got[k].in_lakeside) == (has7, lake)
        if isinstance(lst, list) and any(M.is_int(x) and x in (3, 21) for x in lst):
            exp_ov.add(k)
    assert ov == exp_ov


def test_derive_and_cast(spark, case):
    d, coll = case
    got = _by_id(plans.derive_profile_columns(spark, d))
    u = lambda x: None if x is None else x % (1 << 64)
    for k, (doc, _, _) in coll.items():
        s, a = M.integer(doc.get("something")), M.integer(doc.get("age"))
        r = got[k]
        assert r.age_div_10 == (None if a is None else int(a / 10))
        assert r.s_mod_7 == (None if s is None else (abs(s) % 7) * (1 if s >= 0 else -1))
        assert r.s_sign == (None if s is None else (s > 100) - (s < 100))
        assert (r.not_s, r.s_shl_2) == ((None, None) if s is None else (u(~s), u(s << 2)))
        assert r.s_xor_a == (None if s is None or a is None else u(s ^ a))
    got = _by_id(plans.cast_profile_fields(spark, d))
    for k, (doc, _, _) in coll.items():
        r = got[k]
        b = doc.get("birthday")
        try:
            bd = datetime.date.fromisoformat(b) if isinstance(b, str) and len(b) == 10 else None
        except ValueError:
            bd = None
        sm = doc.get("something")
        dec = Decimal(str(sm)).quantize(Decimal("0.01"), ROUND_HALF_UP) if isinstance(sm, (int, float)) and not isinstance(sm, bool) else None
        assert (r.age_int, r.birthday_date, r.something_dec, r.name_text) == (M.loose_int(doc.get("age")), bd, dec, M.text(doc.get("name")))


def test_times_groups_and_page(spark, case):
    d, coll = case
    got = _by_id(plans.shift_profile_times(spark, d))
    for k, (doc, _, received) in coll.items():
        r = got[k]
        assert r.received_minus_90m == received - datetime.timedelta(minutes=90)
        assert r.received_plus_1d12h == received + datetime.timedelta(days=1, hours=12)
    groups = {}
    for doc, _, _ in coll.values():
        g = groups.setdefault(M.integer(doc.get("age")), [])
        g.append(M.integer(doc.get("something")))
    exp = {}
    for age, ss in groups.items():
        vals = [x for x in ss if x is not None]
        if len(ss) > 1:
            exp[age] = (len(ss), sum(vals) if vals else None, min(vals) if vals else None, max(vals) if vals else None)
    got = {r.age: (r.docs, r.total_something, r.min_something, r.max_something) for r in plans.profile_groups_by_age(spark, d).collect()}
    assert got == exp
    order = sorted(coll.items(), key=lambda kv: (
        M.integer(kv[1][0].get("age")) is None, -(M.integer(kv[1][0].get("age")) or 0),
        M.text(kv[1][0].get("name")) is None, M.text(kv[1][0].get("name")) or "", kv[0]))
    exp = [(k, M.text(v[0].get("name")), M.integer(v[0].get("age")), i + 1) for i, (k, v) in enumerate(order)][10:30]
    got = [(r["_id"], r.name, r.age, r.position) for r in plans.page_profiles(spark, d).collect()]
    assert got == exp


def test_edits(spark, case):
    d, coll = case
    st = _by_id(plans.set_profile_field(spark, d))
    ch = _by_id(plans.change_profile_field(spark, d))
    un = _by_id(plans.unset_profile_fields(spark, d))
    pa = _by_id(plans.patch_profiles(spark, d))
    ins = _by_id(plans.insert_into_profile_lists(spark, d))
    app = _by_id(plans.append_to_profile_lists(spark, d))
    for k, (doc, _, _) in coll.items():
        age, s = M.integer(doc.get("age")), M.integer(doc.get("something"))
        hit = age is not None and age > 60
        assert (st[k].status, st[k].changed) == ("senior" if hit else M.text(doc.get("status")), hit)
        addr = doc.get("address")
        has_city = isinstance(addr, dict) and "city" in addr
        c_hit = s is not None and has_city
        assert (ch[k].city, ch[k].changed) == ("Unknown City" if c_hit else M.text(M.get(doc, "address", "city")), c_hit)
        young = age is not None and age < 18
        assert (un[k].has_prefs, un[k].has_bio, un[k].matched) == (("prefs" in doc) and not young, ("bio" in doc) and not young, young)
        if isinstance(addr, dict):
            assert (pa[k].city, pa[k].country, pa[k].zip, pa[k].list, pa[k].patched) == (None, "XX", M.text(addr.get("zip")), ["0"], True)
        else:
            assert (pa[k].city, pa[k].patched, pa[k].list) == (None, False, M.texts(doc.get("list")))
        lst = doc.get("list")
        if isinstance(lst, list):
            new = lst[:2] + [99] + lst[2:]
            assert (ins[k].list, ins[k].changed) == (M.texts(new), True)
        else:
            assert (ins[k].list, ins[k].changed) == (None, False)
        a_hit = age is not None and age >= 50 and isinstance(lst, list)
        assert (app[k].list, app[k].changed) == (M.texts(lst + [100]) if a_hit else M.texts(lst), a_hit)


def test_update_and_delete(spark, case):
    d, coll = case
    rows = [(k, M.text(v[0].get("name")), M.integer(v[0].get("age"))) for k, v in coll.items()]
    cands = sorted([r for r in rows if (r[1] or "").startswith("A")], key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))[:100]
    chosen = {r[0] for r in cands}
    got = {r["_id"]: (r.name, r.age, r.updated) for r in plans.update_profiles_where(spark, d).collect()}
    exp = {k: (n, (a + 1 if a is not None else None) if k in chosen else a, k in chosen) for k, n, a in rows}
    assert got == exp
    got = {r["_id"]: r.age for r in plans.delete_profiles_where(spark, d).collect()}
    assert got == {k: a for k, _, a in rows if not (a is not None and a > 60)}


def test_validate_and_ingest(spark, case, scratch):
    d, coll = case
    got = _by_id(plans.validate_profile_docs(spark, d, output=f"{scratch}/v"))
    checks = {"name": lambda v: isinstance(v, str), "age": M.is_int, "birthday": lambda v: isinstance(v, str),
              "address": lambda v: isinstance(v, dict), "list": lambda v: isinstance(v, list)}
    for k, (doc, _, _) in coll.items():
        v = [f"missing:{m}" for m in ("name", "age") if m not in doc]
        v += [f"type:{m}" for m, c in checks.items() if m in doc and not c(doc[m])]
        assert (got[k].violations, got[k].valid) == (sorted(v), not v)
    assert spark.read.parquet(f"{scratch}/v/valid").count() == sum(1 for r in got.values() if r.valid)
    ing = _by_id(plans.ingest_profile_docs(spark, d, output=f"{scratch}/i"))
    for k, (doc, body, _) in coll.items():
        assert ing[k].doc == body and ing[k].assigned is False
    assigned = [r for r in ing.values() if r.assigned]
    assert all(len(r["_id"]) == 64 for r in assigned)
    again = _by_id(plans.ingest_profile_docs(spark, d, output=f"{scratch}/i2"))
    assert {k: r.doc for k, r in again.items()} == {k: r.doc for k, r in ing.items()}


def test_bit_and_time_helpers(spark):
    from pyspark.sql import functions as F

    from riskstream.operators import tables as T

    df = spark.createDataFrame([(1, -5, -15), (None, 3, 7)], "a long, b long, c long")
    r = df.select(T.bit_not(F.col("a")).alias("n"), T.shift_left(F.col("b"), 2).alias("s"),
                  T.int_div(F.col("c"), 10).alias("d"), T.shift_right(F.col("b"), 60).alias("r")).collect()
    assert [(x.n, x.s, x.d, x.r) for x in r] == [
        (18446744073709551614, 18446744073709551596, -1, 15), (None, 12, 0, 0)]
    d = spark.createDataFrame([("1999-12-31",), ("2021-02-30",)], "t string")
    got = [x.s for x in d.select(T.shift_times(T.to_date_strict(F.col("t")), years=1, months=2).alias("s")).collect()]
    assert got == [datetime.date(2001, 2, 28), None]


def test_route_to_jsonl(spark, scratch):
    from riskstream.operators.messages import route_to_jsonl

    # Made-up messages for the test.
    rows = [("a", 0, 2, b'{"x": 2}'), ("a", 0, 1, b'[1]'), ("b", 0, 1, b'{"y"'), ("c", 0, 1, b'1')]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    rejects = route_to_jsonl(df, {"a": "alpha", "b": "beta"}, f"{scratch}/out").collect()
    assert sorted((r.topic, r.offset) for r in rejects) == [("b", 1), ("c", 1)]
    lines = [r.value for r in spark.read.text(f"{scratch}/out/route=alpha").collect()]
    assert lines == ["[1]", '{"x":2}']


def test_numbers_named_in_document_order(spark):
    from riskstream.operators.documents import with_numbers_named

    # Made-up documents for the test.
    bodies = [
        '{"a": {"score": 1, "b": [{"score": 2.5}, {"x": {"score": "3"}}]}, "score": 4}',
        '{"score": {"score": 5}, "z": [[{"score": 6}]]}',
        '{"l1": {"l2": {"l3": {"l4": {"score": 7, "l5": {"score": 8}}}}}}',
        '{"none": true}',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = [r.scores for r in with_numbers_named(df, "body", "score", 5, "scores").orderBy("i").collect()]
    assert got == [[1.0, 2.5, 4.0], [5.0, 6.0], [7.0], []]


def _docs(spark, bodies):
    from riskstream.operators.documents import collection

    # Made-up documents for the test.
    rows = [(datetime.datetime(2026, 1, 1), json.dumps({"_id": str(i), **b})) for i, b in enumerate(bodies)]
    return collection(spark.createDataFrame(rows, "received_at timestamp_ntz, body string")).orderBy("_id")


def test_document_edge_cases(spark):
    from pyspark.sql import functions as F

    from riskstream.operators import documents as D

    docs = _docs(spark, [{"x": {"a": 1, "b": 2}, "l": [1, 2, 3]}])
    row = docs.select(
        D.contains(D.field("$.x"), '{"a": 1}').alias("c1"),
        D.contains(D.field("$.x"), '{"a": 2}').alias("c2"),
        D.overlaps(D.field("$.l"), "[2, 3]").alias("o1"),
        D.overlaps(D.field("$.l"), "[3, 4]").alias("o2"),
        D.overlaps(D.field("$.l"), "[5, 6]").alias("o3"),
        D.overlaps(D.field("$.l"), '["2"]').alias("o4"),
    ).first()
    assert tuple(row) == (True, False, True, True, False, False)

    patched = D.merge_patch(_docs(spark, [{"a": {"x": 1, "y": 2}, "l": [1]}]), F.lit(True), {"a": {"x": None}, "l": [2]})
    assert json.loads(patched.select(F.to_json("doc")).first()[0]) == {"_id": "0", "a": {"y": 2}, "l": [2]}

    lists = _docs(spark, [{"l": [1, 2]}])
    at1 = D.array_insert(lists, F.lit(True), "l", 1, D.json_value(9)).select(D.list_texts("$.l")).first()[0]
    at7 = D.array_insert(lists, F.lit(True), "l", 7, D.json_value(9)).select(D.list_texts("$.l")).first()[0]
    assert (at1, at7) == (["1", "9", "2"], ["1", "2", "9"])

    no_m = _docs(spark, [{"k": 1}])
    changed = D.change_field(no_m, F.lit(True), "m", D.json_value(5))
    assert (changed.select(D.has_path("$.m")).first()[0], changed.first().changed) == (False, False)

    ages = _docs(spark, [{"age": 12}, {"age": 13}, {"age": None}]).select("_id", D.int_field("$.age").alias("age"))
    left, deleted = D.delete_where(ages, F.col("age") > 12)
    assert sorted((r["_id"], r.age) for r in left.collect()) == [("0", 12), ("2", None)] and deleted == 1


def test_oversized_integers_read_as_null(spark):
    from pyspark.sql import functions as F

    from riskstream.operators import documents as D

    docs = _docs(spark, [{"age": 99999999999, "name": "Ana X"}])
    row = docs.select(D.int_field("$.age").try_cast("int").alias("a")).first()
    assert row.a is None
