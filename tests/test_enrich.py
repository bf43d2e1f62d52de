import os

import pyarrow.parquet as pq
import pytest
from riskstream.operators.keyed import KeyConflictError, append_strict
from tests.reply_model import parse, valid


# Made-up model replies for the test, one per extraction rule.
EDGE = [
    ("Reason: a\nMitigation: b", ("a", "b", "ok")),
    ("Reason: a\nReason: c: d", ("c: d", "", "ok")),
    ("Reason: a\nMitigation: set reasonable limits", ("set reasonable limits", "set reasonable limits", "ok")),
    ("**Reason:** a", ("** a", "", "ok")),
    ("Looks odd", ("Looks odd", "The model did not provide a separate mitigation step.", "unformatted")),
    ("The reason follows\nReason: a", (None, None, "error")),
    ("  REASON: x\r\n\r\nmitigation:y  ", ("x", "y", "ok")),
    (None, (None, None, "error")),
    ("", ("", "The model did not provide a separate mitigation step.", "unformatted")),
]


def _expected_backfill(d):
    txn = pq.read_table(f"{d}/txn_store.parquet").to_pandas()
    pred = pq.read_table(f"{d}/risk_predictions.parquet").to_pandas()
    expl = pq.read_table(f"{d}/explanations.parquet").to_pandas()
    rep = pq.read_table(f"{d}/model_replies.parquet").to_pandas()
    risky = set(pred[pred.is_risky == 1].txn_id)
    cases = set(txn.txn_id) & risky - set(expl.txn_id)
    latest = {}
    for r in rep.itertuples():
        k = (r.requested_at, r.reply is not None, r.reply or "")
        if r.txn_id not in latest or k > latest[r.txn_id][0]:
            latest[r.txn_id] = (k, r.reply)
    out = {}
    for c in cases:
        reason, mit, status = parse(latest[c][1] if c in latest else None)
        out[c] = (reason, mit, status, status != "error" and valid(reason))
    return out


def test_strict_append_rejects_existing_id(spark):
    target = spark.createDataFrame([("1", "a", "b")], "txn_id string, risk_reason string, mitigation_suggestion string")
    with pytest.raises(KeyConflictError):
        append_strict(target, target, "txn_id")
    twice = spark.createDataFrame([("2", "a", "b"), ("2", "c", "d")], target.schema)
    with pytest.raises(KeyConflictError):
        append_strict(target, twice, "txn_id")
