"""Plain-Python statements of the document rules, used to check the Spark jobs."""

import json
import re


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def collection(pdf):
    """{_id: (doc, body, received_at)}: JSON objects with a string _id, latest body per id."""
    best = {}
    for r in pdf.itertuples():
        try:
            d = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(d, dict) or not isinstance(d.get("_id"), str):
            continue
        k = (r.received_at, r.body.encode("utf-8"))
        if d["_id"] not in best or k > best[d["_id"]][0]:
            best[d["_id"]] = (k, d, r.body, r.received_at)
    return {i: (v[1], v[2], v[3]) for i, v in best.items()}


def texts(lst):
    if not isinstance(lst, list):
        return None
    return [json.dumps(x, separators=(",", ":"), ensure_ascii=False) for x in lst]


def get(d, *path):
    for p in path:
        if not isinstance(d, dict) or p not in d:
            return None
        d = d[p]
    return d


def text(v):
    return v if isinstance(v, str) else None


def integer(v):
    return v if is_int(v) else None


def loose_int(v):
    if is_int(v):
        return v
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        return int(v)
    return None


def scores(d, depth=5):
    out = []

    def walk(x, left):
        if left <= 0:
            return
        if isinstance(x, dict):
            for k, v in x.items():
                if k == "score" and isinstance(v, (int, float)) and not isinstance(v, bool):
                    out.append(float(v))
                if isinstance(v, (dict, list)):
                    walk(v, left - 1)
        elif isinstance(x, list):
            for v in x:
                if isinstance(v, (dict, list)):
                    walk(v, left - 1)

    walk(d, depth)
    return out
