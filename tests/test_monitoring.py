import collections
import datetime

import pyarrow.parquet as pq
import pytest

from riskstream.plans import monitoring as plans
from tests.feed_model import decode
from tests.oracle import assert_same_rows

WHERE = ["sf0.01", "odd"]


@pytest.mark.parametrize("where", WHERE)
def test_daily_exposure_matches_sql(spark, data_root, where):
    d = f"{data_root}/{where}"
    assert_same_rows(plans.daily_risk_exposure(spark, d), d, plans.DAILY_RISK_EXPOSURE_SQL)


def _parse(ts):
    if not isinstance(ts, str):
        return None
    try:
        return datetime.datetime.fromisoformat(ts)
    except ValueError:
        return None


@pytest.mark.parametrize("where", WHERE)
def test_delivery_lag_matches_python(spark, data_root, where):
    d = f"{data_root}/{where}"
    pdf = pq.read_table(f"{d}/txn_feed.parquet").to_pandas()
    acc = collections.defaultdict(lambda: [0, 0, None, None, None, 0])
    for r in pdf.itertuples():
        a = acc[(r.topic, r.partition)]
        a[0] += 1
        a[2] = r.offset if a[2] is None else min(a[2], r.offset)
        a[3] = r.offset if a[3] is None else max(a[3], r.offset)
        fields, reason = decode(r.value)
        if reason is None:
            a[1] += 1
            t = _parse(fields["timestamp"])
            if t is not None:
                lag = (r.timestamp.to_pydatetime() - t).total_seconds()
                a[4] = lag if a[4] is None else max(a[4], lag)
                a[5] += lag > 3600
    got = {(r.topic, r.partition): [r.messages, r.usable, r.first_offset, r.last_offset,
                                    None if r.max_lag_seconds is None else round(r.max_lag_seconds, 3), r.late_messages]
           for r in plans.feed_delivery_lag(spark, d).collect()}
    exp = {k: [v[0], v[1], v[2], v[3], None if v[4] is None else round(v[4], 3), v[5]] for k, v in acc.items()}
    assert got == exp


@pytest.mark.parametrize("where", WHERE)
def test_archive_counts_match_python(spark, data_root, where):
    import json

    d = f"{data_root}/{where}"
    pdf = pq.read_table(f"{d}/bus_messages.parquet").to_pandas()
    routes = {"ecom-transactions": "transactions", "ecom-inventory": "inventory", "ecom-pageviews": "pageviews"}
    acc = collections.defaultdict(lambda: [0, 0, 0, None, None])
    for r in pdf.itertuples():
        if r.topic not in routes:
            continue
        try:
            json.loads(r.value.decode("utf-8"))
            ok = True
        except Exception:
            ok = False
        a = acc[(routes[r.topic], r.topic, r.partition)]
        a[0] += 1
        a[1 if ok else 2] += 1
        a[3] = r.offset if a[3] is None else min(a[3], r.offset)
        a[4] = r.offset if a[4] is None else max(a[4], r.offset)
    got = {(r.route, r.topic, r.partition): [r.messages, r.archived, r.rejected, r.first_offset, r.last_offset]
           for r in plans.archive_route_counts(spark, d).collect()}
    assert got == dict(acc)
