"""Property test: landing and typing of random dirty payloads equal the plain-Python rules.

Payloads are generated, not real: random mixes of well-formed and dirty
values (numbers as text, halves, junk, booleans, nested objects, times in
several offsets, missing keys), plus some texts broken on purpose.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import pandas as pd

import brute
from compare import assert_same
from fixtures import records
from tidewatch.operators import silver as S
from tidewatch.plans.layers import Layers
from tidewatch.sources import bronze as B

numbers = st.one_of(
    st.integers(min_value=-10**6, max_value=10**6),
    st.sampled_from([12.5, -12.5, 0.5, 166.6, 503.0, 1e2]),
    st.sampled_from(["503", " 42 ", "12.7", "-0.5", "abc", "", "1e2"]),
    st.booleans(), st.none(), st.just({"nested": 1}))
times = st.one_of(
    st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2030, 1, 1)).map(
        lambda t: t.isoformat()),
    st.builds(lambda t, h: t.isoformat() + f"{'+' if h >= 0 else '-'}{abs(h):02d}:00",
              st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1)),
              st.integers(min_value=-11, max_value=12)),
    st.builds(lambda t: t.isoformat(timespec="seconds") + "Z",
              st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1))),
    st.builds(lambda t, spec: t.isoformat(sep=" ", timespec=spec),
              st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1)),
              st.sampled_from(["hours", "minutes", "seconds", "milliseconds"])),
    st.sampled_from(["junk", "", "2026-03-02", "1000", "2026-03-02T08:00:01+0530", " 2026-03-02T08:00:01 "]),
    st.integers(), st.none())
texts = st.one_of(st.text(max_size=8), st.none(), st.integers())
levels = st.sampled_from(["INFO", "WARN", "ERROR", "HEARTBEAT", "heartbeat", None, "", 3])


@st.composite
def payload(draw):
    obj = {}
    for key, values in (("event_id", st.one_of(st.sampled_from(["a", "b", "A"]), st.none())),
                        ("event_ts", times), ("service", texts), ("level", levels),
                        ("status_code", numbers), ("latency_ms", numbers), ("endpoint", texts),
                        ("message", texts)):
        if draw(st.booleans()) or key in ("event_id", "level"):
            obj[key] = draw(values)
    text = json.dumps(obj)
    return draw(st.sampled_from([text, text, text, text[:-3], text + " x", "[" + text + "]"]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(payload(), st.integers(min_value=0, max_value=10**6)), min_size=1, max_size=60))
def test_typed_rows_match_the_rules(spark, batch):
    base = dt.datetime(2024, 1, 1)
    rows = [(text, base + dt.timedelta(microseconds=us), "ch", i) for i, (text, us) in enumerate(batch)]
    frame = pd.DataFrame(rows, columns=["raw_payload", "landed_at", "channel", "offset_token"])
    want = brute.typed_rows(brute.bronze_rows(frame))
    got = S.typed_requests(B.land(records(spark, rows)))
    assert_same(got, want, list(brute.SILVER_COLUMNS))


@st.composite
def delivery(draw):
    """A typed request as a payload plus a landing time drawn from a few values, so ties are common."""
    obj = {"event_id": draw(st.sampled_from(["a", "b", "c", None])),
           "event_ts": draw(st.sampled_from(["2024-01-01T12:00:01+00:00", "2024-01-01T12:00:59.999999Z",
                                             "2024-01-01T12:01:00", "junk"])),
           "service": draw(st.sampled_from(["cart", "auth", None])),
           "level": draw(st.sampled_from(["INFO", "ERROR", "HEARTBEAT", None])),
           "status_code": draw(st.sampled_from([200, 404, 500, 503, None])),
           "latency_ms": draw(st.sampled_from([10, 20, 30, 40, 3000, None])),
           "message": draw(st.sampled_from(["m", "n", None]))}
    landed = dt.datetime(2024, 1, 1, 12, 2) + dt.timedelta(seconds=draw(st.integers(min_value=0, max_value=2)))
    return json.dumps(obj), landed


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(delivery(), min_size=1, max_size=40))
def test_silver_and_gold_match_the_rules(spark, batch):
    rows = [(text, landed, "ch", i) for i, (text, landed) in enumerate(batch)]
    frame = pd.DataFrame(rows, columns=["raw_payload", "landed_at", "channel", "offset_token"])
    want_silver = brute.silver(frame)
    layers = Layers(records(spark, rows))
    assert_same(layers.silver, want_silver.to_dict("records"), list(brute.SILVER_COLUMNS))
    assert_same(layers.gold, brute.gold(want_silver).to_dict("records"))


@st.composite
def broken_text(draw):
    """A payload text, often broken on purpose (made up for the test): truncated, repeated top-level
    keys, non-objects, trailing text, blanks, single quotes."""
    obj = {k: draw(st.one_of(st.integers(), st.text(max_size=4), st.none(), st.just([1, {"x": 2}])))
           for k in draw(st.lists(st.sampled_from(["event_id", "level", "a", "b"]), max_size=3, unique=True))}
    text = json.dumps(obj)
    choice = draw(st.integers(min_value=0, max_value=9))
    if choice == 0:
        return text[: draw(st.integers(min_value=0, max_value=max(0, len(text) - 1)))]
    if choice == 1 and obj:
        key = next(iter(obj))
        return text[:-1] + (", " if len(obj) else "") + json.dumps(key) + ": 1}"
    if choice == 2:
        return draw(st.sampled_from(["[1, 2]", '"keepalive"', "42", "null", "true", "[]"]))
    if choice == 3:
        return text + draw(st.sampled_from([" x", "}", " {}", "{}", ",{}", ', "k": 1}', "]}", "\n"]))
    if choice == 4:
        return draw(st.sampled_from(["", "   ", "\t\n", None]))
    if choice == 5:
        return text.replace('"', "'")
    return draw(st.sampled_from([text, " " + text + " ", text + "\n"]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(broken_text(), min_size=1, max_size=60))
def test_reject_reasons_match_the_rules(spark, texts):
    rows = [(t, dt.datetime(2024, 1, 1), "ch", i) for i, t in enumerate(texts)]
    got = {r.offset_token: r.reason for r in B.rejected(records(spark, rows)).collect()}
    want = {i: brute.classify(t)[0] for i, t in enumerate(texts)}
    assert {i: got.get(i) for i in want} == want
