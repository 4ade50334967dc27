"""Landing and typing of individual payloads: rejection reasons, casts, times, keys."""

from __future__ import annotations

import datetime as dt

import pytest

from fixtures import raw, records
from tidewatch.functions import payload as P
from tidewatch.operators import silver as S
from tidewatch.sources import bronze as B


def _reasons(spark, texts):
    df = records(spark, [raw(t, offset=i) for i, t in enumerate(texts)])
    got = {r.offset_token: r.reason for r in B.rejected(df).collect()}
    return [got.get(i) for i in range(len(texts))]


def test_reject_reasons(spark):
    # Deliberately broken payloads, made up for the test.
    texts = [None, "", "   ", "{bad", '{"a": 1, "a": 2}', "[1, 2]", '"keepalive"', "42", "null",
             '{"event_id": "x", "level": "INFO"}', '{"a": 1} trailing']
    got = _reasons(spark, texts)
    assert got == [
        "null_payload", "empty", "empty", "invalid_json", "duplicate_key", "not_object", "not_object",
        "not_object", "not_object", None, "invalid_json"]
    assert {r for r in got if r} == set(P.REJECT_REASONS)


def test_one_json_value_of_any_depth_lands(spark):
    nested = lambda depth: '{"a":' * depth + "1" + "}" * depth
    # Made up for the test: deep nesting, text after the first value, and repeated keys in odd places.
    cases = {nested(17): None, nested(100): None, '{"a":1},"k":{"b":1}': "invalid_json", '{"a":1}] [{"b":1}': "invalid_json",
             '{"a":{"b":1,"b":2}}': "duplicate_key", '[{"b":1,"b":2}]': "duplicate_key",
             '{"a":1,"a":2} x': "invalid_json", "{'a':1,'a':2}": "invalid_json"}
    assert _reasons(spark, list(cases)) == list(cases.values())
    assert B.land(records(spark, [raw(t) for t in cases])).count() == 2


def test_landing_keeps_every_delivery(spark):
    ok = '{"event_id": "x", "level": "INFO"}'
    # The last payload is deliberately truncated, made up for the test.
    df = records(spark, [raw(ok, offset=1), raw(ok, offset=1), raw("{bad", offset=2)])
    assert B.land(df).count() == 2


def _typed(spark, text):
    df = records(spark, [raw(text)])
    return S.flatten_events(B.land(df)).collect()[0]


@pytest.mark.parametrize("value, expected", [
    ("503", 503), ('"503"', 503), ('"abc"', None), ("12.7", 13), ("-12.5", -13), ('"12.5"', 13),
    ("true", None), ("null", None), ('" 42 "', 42)])
def test_whole_numbers(spark, value, expected):
    assert _typed(spark, '{"status_code": %s}' % value).status_code == expected


@pytest.mark.parametrize("text, expected", [
    ("2026-07-01T12:00:00+02:00", dt.datetime(2026, 7, 1, 10, 0)),
    ("2026-07-01T12:00:00+02:00 ", dt.datetime(2026, 7, 1, 10, 0)),
    ("2026-03-02T08:00:01.233212+00:00", dt.datetime(2026, 3, 2, 8, 0, 1, 233212)),
    ("2026-03-02T08:00:01Z", dt.datetime(2026, 3, 2, 8, 0, 1)),
    ("2026-03-02T08:00:01", dt.datetime(2026, 3, 2, 8, 0, 1)),
    ("2026-03-02T08:00:01.5-05:30", dt.datetime(2026, 3, 2, 13, 30, 1, 500000)),
    ("junk", None)])
def test_event_time_is_utc(spark, text, expected):
    assert _typed(spark, '{"event_ts": "%s"}' % text).event_ts == expected


def test_keys_are_case_sensitive(spark):
    row = _typed(spark, '{"Level": "INFO", "service": " Cart "}')
    assert row.log_level is None
    assert row.service == " Cart ", "text is taken as sent, without trimming"


def test_ties_on_landing_time_pick_the_same_winner_in_any_order(spark):
    a = raw('{"event_id": "x", "level": "INFO", "latency_ms": 5}', landed="12:00:00", offset=1)
    b = raw('{"event_id": "x", "level": "INFO", "latency_ms": 7}', landed="12:00:00", offset=2)
    for rows in ([a, b], [b, a]):
        out = S.silver_events(B.land(records(spark, rows))).collect()
        assert [r.latency_ms for r in out] == [7]


def test_lower_case_heartbeat_is_kept(spark):
    rows = [raw('{"event_id": "x", "level": "heartbeat"}'), raw('{"event_id": "y", "level": "HEARTBEAT"}')]
    out = S.silver_events(B.land(records(spark, rows))).collect()
    assert [r.event_id for r in out] == ["x"]


def test_text_after_the_first_value_is_refused(spark):
    # Concatenated and trailing-garbage payloads, made up for the test.
    texts = ['{}}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"x":1},"a":1}', '{"a":{"b":[1,{"c":"}{"}]}}',
             ' {"a":"x\\"}"} ', '{"a":[{"b":1},{"c":2}]}']
    assert _reasons(spark, texts) == ["invalid_json"] * 4 + [None, None, None]
