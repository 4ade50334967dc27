"""Plain-Python restatement of the layer rules, used as a brute-force check.

Row by row and without Spark: strict JSON with the standard library, then
typing, heartbeat filtering, latest-copy dedup and per-minute health with
pandas.  Slow, but small enough to read against the definitions.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import numpy as np
import pandas as pd

SILVER_COLUMNS = ["event_id", "event_ts", "service", "log_level", "status_code", "latency_ms",
                  "endpoint", "region", "trace_id", "dependency", "message", "landed_at"]


class _Dup(Exception):
    pass


def classify(text):
    """Reason a payload text cannot be landed, or None with the parsed object."""
    if text is None:
        return "null_payload", None
    if text.strip(" \t\n\r") == "":
        return "empty", None
    dup = []

    def hook(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            dup.append(True)
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)

    try:
        obj = json.loads(text, object_pairs_hook=hook, parse_constant=no_constants)
    except ValueError:
        return "invalid_json", None
    if dup:
        return "duplicate_key", None
    if not isinstance(obj, dict):
        return "not_object", None
    return None, obj


def as_text(obj, key):
    v = obj.get(key)
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def as_whole(obj, key):
    v = obj.get(key)
    if v is None or isinstance(v, bool):
        return None
    try:
        d = Decimal(v.strip() if isinstance(v, str) else repr(v) if isinstance(v, float) else v)
    except (InvalidOperation, ValueError, TypeError):
        return None
    if not d.is_finite():
        return None
    r = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    if not -(2 ** 63) <= r < 2 ** 63:
        return None
    return r


def as_utc(obj, key):
    v = obj.get(key)
    if not isinstance(v, str):
        return None
    try:
        t = dt.datetime.fromisoformat(v.strip())
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def bronze_rows(records: pd.DataFrame) -> list[dict]:
    out = []
    for r in records.itertuples(index=False):
        reason, obj = classify(r.raw_payload)
        if reason is None:
            out.append({"obj": obj, "landed_at": r.landed_at, "channel": r.channel,
                        "offset_token": r.offset_token})
    return out


def typed_rows(bronze: list[dict]) -> list[dict]:
    rows = []
    for b in bronze:
        o = b["obj"]
        rows.append({
            "event_id": as_text(o, "event_id"), "event_ts": as_utc(o, "event_ts"),
            "service": as_text(o, "service"), "log_level": as_text(o, "level"),
            "status_code": as_whole(o, "status_code"), "latency_ms": as_whole(o, "latency_ms"),
            "endpoint": as_text(o, "endpoint"), "region": as_text(o, "region"),
            "trace_id": as_text(o, "trace_id"), "dependency": as_text(o, "dependency"),
            "message": as_text(o, "message"), "landed_at": pd.Timestamp(b["landed_at"]).to_pydatetime(),
        })
    return [r for r in rows if r["log_level"] is not None and r["log_level"] != "HEARTBEAT"]


def _sort_key(row):
    order = ["landed_at"] + [c for c in SILVER_COLUMNS if c not in ("event_id", "landed_at")]
    return tuple((0, 0) if row[c] is None else (1, row[c]) for c in order)


def silver(records: pd.DataFrame) -> pd.DataFrame:
    best: dict = {}
    for r in typed_rows(bronze_rows(records)):
        k = r["event_id"]
        if k not in best or _sort_key(r) > _sort_key(best[k]):
            best[k] = r
    return pd.DataFrame(list(best.values()), columns=SILVER_COLUMNS)


def interpolated(values, p):
    vals = sorted(v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v)))
    if not vals:
        return None
    return float(np.percentile(np.array(vals, dtype=float), p * 100, method="linear"))


def health(events: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    rows = []
    for k, g in events.groupby(keys, dropna=False):
        k = k if isinstance(k, tuple) else (k,)
        req = len(g)
        err = int((g["status_code"].fillna(-1) >= 500).sum())
        rows.append(dict(zip(keys, [None if pd.isna(x) else x for x in k]),
                         request_count=req, error_count=err, error_rate=err / req,
                         p95_latency_ms=interpolated(g["latency_ms"].tolist(), 0.95)))
    return pd.DataFrame(rows, columns=keys + ["request_count", "error_count", "error_rate", "p95_latency_ms"])


def gold(silver_df: pd.DataFrame) -> pd.DataFrame:
    s = silver_df.copy()
    s["minute_bucket"] = pd.to_datetime(s["event_ts"]).dt.floor("min")
    return health(s, ["service", "minute_bucket"])
