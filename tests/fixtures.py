"""Hand-built channel records for tests.

All rows below are made up for the tests: a few requests of four services on
2024-01-01 UTC, chosen to exercise heartbeats, a missing level, NULL ids,
redelivered copies, minute boundaries and a late event.
"""

from __future__ import annotations

import datetime as dt
import json

from tidewatch import schemas

DAY = dt.datetime(2024, 1, 1)


def at(clock: str) -> dt.datetime:
    """12:00:59.999999 -> a datetime on the fixture day."""
    hms, _, frac = clock.partition(".")
    h, m, s = (int(x) for x in hms.split(":"))
    return DAY.replace(hour=h, minute=m, second=s, microsecond=int(frac.ljust(6, "0")) if frac else 0)


# (event_id, event_ts, service, level, status_code, latency_ms, landed_at); None = key absent.
GOLDEN = [
    ("a", "12:00:01", "cart", "INFO", 200, 10, "12:00:02"),
    ("b", "12:00:10", "cart", "INFO", 200, 20, "12:00:11"),
    ("c", "12:00:20", "cart", "INFO", 400, 30, "12:00:21"),
    ("f", "12:00:30", "cart", None, 500, 100, "12:00:31"),
    ("g", "12:00:40", "auth", "INFO", None, None, "12:00:41"),
    ("d", "12:00:59.999999", "cart", "ERROR", 500, 40, "12:01:00"),
    ("e", "12:01:00", "cart", "INFO", 200, 50, "12:01:01"),
    ("e", "12:01:00", "cart", "ERROR", 503, 3000, "12:01:05"),
    ("a", "12:00:01", "cart", "HEARTBEAT", 500, 9999, "12:01:06"),
    ("h", "12:01:10", "search", "INFO", 200, 60, "12:01:11"),
    ("h", "12:02:10", "search", "INFO", 200, 70, "12:02:11"),
    (None, "12:02:20", "search", "INFO", 200, 80, "12:02:21"),
    (None, "12:02:30", "search", "INFO", 200, 90, "12:02:31"),
    ("i", "12:00:45", "inventory", "ERROR", 503, 4000, "12:04:50"),
]


def payload(event_id, event_ts, service, level, status, latency) -> str:
    obj = {}
    if event_id is not None:
        obj["event_id"] = event_id
    obj["event_ts"] = at(event_ts).isoformat() + "+00:00"
    obj["service"] = service
    if level is not None:
        obj["level"] = level
    if status is not None:
        obj["status_code"] = status
    if latency is not None:
        obj["latency_ms"] = latency
    obj.update({"endpoint": "/x", "region": "r1", "trace_id": "t", "dependency": None, "message": "m"})
    return json.dumps(obj)


def golden_rows(indices=None):
    """log_records rows for the golden fixture (1-based row numbers)."""
    out = []
    for i, (eid, ts, svc, lvl, st, lat, landed) in enumerate(GOLDEN, start=1):
        if indices is None or i in indices:
            out.append((payload(eid, ts, svc, lvl, st, lat), at(landed), "ch-0", i))
    return out


def records(spark, rows):
    return spark.createDataFrame(rows, schemas.LOG_RECORDS)


def raw(text, landed="12:00:00", channel="ch-0", offset=1):
    """One log_records row with a literal payload text."""
    return (text, at(landed), channel, offset)
