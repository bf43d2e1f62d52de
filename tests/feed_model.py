"""Plain-Python statements of the feed rules, used to check the Spark jobs row by row."""

import json
import math

FIELDS = ["txn_id", "timestamp", "txn_type", "amount", "source_account", "dest_account",
          "status", "ip_address", "device_id"]


def decode(value):
    """(fields dict or None, reject reason or None) for one raw message value."""
    if value is None:
        return None, "bad_json"
    try:
        text = value.decode("utf-8")
        doc = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None, "bad_json"
    if not isinstance(doc, dict):
        return None, "bad_json"
    out = {}
    for f in FIELDS:
        v = doc.get(f)
        if f == "amount":
            out[f] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        else:
            out[f] = v if isinstance(v, str) else None
    if out["txn_id"] is None:
        return out, "no_txn_id"
    if out["amount"] is None or math.isnan(out["amount"]):
        return out, "no_amount"
    return out, None
