"""Queries over real test tables against a plain-Python brute force of the same rules.

Runs on the smallest scale and on the copy with nulls, repeats and odd rows.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

import brute
from compare import assert_same, ts
from tidewatch.plans import jobs

DATASETS = ["sf0.001", "odd"]
MIN = dt.timedelta(minutes=1)


class Brute:
    def __init__(self, folder):
        self.folder = folder
        self.records = pd.read_parquet(os.path.join(folder, "log_records.parquet"))
        self.catalog = pd.read_parquet(os.path.join(folder, "service_catalog.parquet"))
        self.status = pd.read_parquet(os.path.join(folder, "channel_status.parquet"))
        self.bronze = brute.bronze_rows(self.records)
        self.typed = brute.typed_rows(self.bronze)
        self.silver = brute.silver(self.records)
        self.silver_rows = self.silver.to_dict("records")
        for r in self.silver_rows:
            for k, v in list(r.items()):
                if v is not None and not isinstance(v, str) and pd.isna(v):
                    r[k] = None
            r["event_ts"] = ts(r["event_ts"])
            r["landed_at"] = ts(r["landed_at"])
            r["minute"] = None if r["event_ts"] is None else r["event_ts"].replace(second=0, microsecond=0)
        self.gold = self._gold()
        self.as_of = max(r["event_ts"] for r in self.silver_rows if r["event_ts"] is not None)

    def _gold(self):
        groups = defaultdict(list)
        for r in self.silver_rows:
            groups[(r["service"], r["minute"])].append(r)
        out = []
        for (svc, m), rows in groups.items():
            out.append(dict(service=svc, minute_bucket=m, **health(rows)))
        return out


def health(rows, req="request_count", err="error_count"):
    n = len(rows)
    e = sum(1 for r in rows if r["status_code"] is not None and r["status_code"] >= 500)
    return {req: n, err: e, "error_rate": e / n if n else 0.0,
            "p95_latency_ms": brute.interpolated([r["latency_ms"] for r in rows], 0.95)}


@pytest.fixture(scope="module", params=DATASETS)
def case(request, data_root):
    return Brute(os.path.join(data_root, request.param))


def recent_rows(b):
    cut = b.as_of - 5 * MIN
    return [r for r in b.silver_rows if r["minute"] is not None and r["minute"] >= cut]


def test_recent_health(spark, case):
    cut = case.as_of - 5 * MIN
    per = defaultdict(list)
    for g in case.gold:
        if g["minute_bucket"] is not None and g["minute_bucket"] >= cut:
            per[g["service"]].append(g)
    want = []
    for svc, gs in per.items():
        r, e = sum(g["request_count"] for g in gs), sum(g["error_count"] for g in gs)
        p = [g["p95_latency_ms"] for g in gs if g["p95_latency_ms"] is not None]
        want.append(dict(service=svc, requests=r, errors=e, error_rate=e / r if r else 0.0,
                         p95_latency_ms=max(p) if p else None))
    assert_same(jobs.recent_health(spark, case.folder), want)
    worst = sorted(want, key=lambda w: (-w["error_rate"], w["service"] is None, w["service"] or ""))[0]
    assert_same(jobs.worst_service(spark, case.folder), [worst])


def test_region_and_true_recent_p95(spark, case):
    groups = defaultdict(list)
    for r in recent_rows(case):
        groups[(r["service"], r["region"])].append(r)
    want = [dict(service=s, region=g, **health(rows, "requests", "errors")) for (s, g), rows in groups.items()]
    assert_same(jobs.region_health(spark, case.folder), want)
    per = defaultdict(list)
    for r in recent_rows(case):
        per[r["service"]].append(r["latency_ms"])
    want = [dict(service=s, events=len(v), p95_latency_ms=brute.interpolated(v, 0.95)) for s, v in per.items()]
    assert_same(jobs.true_recent_p95(spark, case.folder), want, ["service", "events", "p95_latency_ms"])


def test_grouped_health_variants(spark, case):
    groups = defaultdict(list)
    for r in case.silver_rows:
        hour = None if r["event_ts"] is None else r["event_ts"].replace(minute=0, second=0, microsecond=0)
        groups[(r["service"], hour)].append(r)
    want = [dict(service=s, hour_bucket=h, **health(rows)) for (s, h), rows in groups.items()]
    assert_same(jobs.hourly_health_rollup(spark, case.folder), want)

    groups = defaultdict(list)
    for r in case.silver_rows:
        groups[(r["service"], r["endpoint"], r["minute"])].append(r)
    want = [dict(service=s, endpoint=e, minute_bucket=m, **health(rows)) for (s, e, m), rows in groups.items()]
    assert_same(jobs.endpoint_health(spark, case.folder), want)


def test_daily_and_profiles(spark, case):
    groups = defaultdict(list)
    for r in case.silver_rows:
        groups[(r["service"], None if r["event_ts"] is None else r["event_ts"].date())].append(r)
    want = []
    for (s, d), rows in groups.items():
        h = health(rows, "requests", "errors")
        lat = [r["latency_ms"] for r in rows]
        err = {r["endpoint"] for r in rows if r["endpoint"] is not None}
        reg = {r["region"] for r in rows if r["region"] is not None}
        want.append(dict(service=s, day=d, requests=h["requests"], errors=h["errors"], error_rate=h["error_rate"],
                         p50_latency_ms=brute.interpolated(lat, 0.5), p95_latency_ms=brute.interpolated(lat, 0.95),
                         p99_latency_ms=brute.interpolated(lat, 0.99), endpoints=len(err), regions=len(reg)))
    assert_same(jobs.daily_service_summary(spark, case.folder), want)

    per = defaultdict(list)
    for r in case.silver_rows:
        per[r["service"]].append(r["latency_ms"])
    want = []
    for s, lat in per.items():
        nn = [x for x in lat if x is not None]
        want.append(dict(service=s, events=len(lat), p50_latency_ms=brute.interpolated(lat, 0.5),
                         p90_latency_ms=brute.interpolated(lat, 0.9), p95_latency_ms=brute.interpolated(lat, 0.95),
                         p99_latency_ms=brute.interpolated(lat, 0.99), max_latency_ms=max(nn) if nn else None))
    assert_same(jobs.latency_percentile_profile(spark, case.folder), want)


def band(x):
    if x is None:
        return None
    if x < 0:
        return -1
    return max(b for b in (0, 50, 100, 250, 500, 1000, 2500) if b <= x)


def test_status_and_histogram(spark, case):
    per_svc = Counter(r["service"] for r in case.silver_rows)
    codes = Counter((r["service"], r["status_code"]) for r in case.silver_rows)
    want = [dict(service=s, status_code=c, events=n, share=n / per_svc[s]) for (s, c), n in codes.items()]
    assert_same(jobs.status_code_breakdown(spark, case.folder), want)
    bands = Counter((r["service"], band(r["latency_ms"])) for r in case.silver_rows)
    want = [dict(service=s, band_lower_ms=b, events=n) for (s, b), n in bands.items()]
    assert_same(jobs.latency_histogram(spark, case.folder), want)


def test_rolling_and_worst_history(spark, case):
    keyed = [g for g in case.gold if g["service"] is not None and g["minute_bucket"] is not None]
    by_svc = defaultdict(list)
    for g in keyed:
        by_svc[g["service"]].append(g)
    want = []
    for g in keyed:
        win = [x for x in by_svc[g["service"]] if g["minute_bucket"] - 4 * MIN <= x["minute_bucket"] <= g["minute_bucket"]]
        want.append(window_row(win, service=g["service"], minute_bucket=g["minute_bucket"]))
    assert_same(jobs.rolling_health_5m(spark, case.folder), want)

    minutes = {g["minute_bucket"] for g in case.gold if g["minute_bucket"] is not None}
    want = []
    for m in minutes:
        per = defaultdict(list)
        for g in case.gold:
            if g["minute_bucket"] is not None and m - 5 * MIN <= g["minute_bucket"] <= m:
                per[g["service"]].append(g)
        rows = [window_row(v, service=s) for s, v in per.items()]
        best = sorted(rows, key=lambda w: (-w["error_rate"], w["service"] is None, w["service"] or ""))[0]
        want.append(dict(best, minute_bucket=m))
    assert_same(jobs.worst_service_history(spark, case.folder), want)


def window_row(gs, **keys):
    r, e = sum(g["request_count"] for g in gs), sum(g["error_count"] for g in gs)
    p = [g["p95_latency_ms"] for g in gs if g["p95_latency_ms"] is not None]
    return dict(keys, requests=r, errors=e, error_rate=e / r if r else 0.0, p95_latency_ms=max(p) if p else None)


def test_gap_filled(spark, case):
    newest = max(g["minute_bucket"] for g in case.gold if g["minute_bucket"] is not None)
    minutes = [newest - i * MIN for i in range(60)]
    have = {(g["service"], g["minute_bucket"]): g for g in case.gold}
    services = {g["service"] for g in case.gold if g["service"] is not None and g["minute_bucket"] in minutes}
    want = []
    for s in services:
        for m in minutes:
            g = have.get((s, m))
            want.append(dict(g, filled=False) if g else dict(service=s, minute_bucket=m, request_count=0, error_count=0,
                                                             error_rate=0.0, p95_latency_ms=None, filled=True))
    assert_same(jobs.gold_gap_filled(spark, case.folder), want)


def incidents_of(gold):
    bad = sorted((g["service"], g["minute_bucket"]) for g in gold
                 if g["service"] is not None and g["minute_bucket"] is not None and degraded(g))
    runs = []
    for s, m in bad:
        if runs and runs[-1]["service"] == s and runs[-1]["incident_end"] == m:
            runs[-1]["incident_end"] = m + MIN
            runs[-1]["minutes"] += 1
        else:
            runs.append(dict(service=s, incident_start=m, incident_end=m + MIN, minutes=1))
    return runs


def degraded(g):
    p95 = g["p95_latency_ms"]
    return g["request_count"] >= 1 and (g["error_rate"] >= 0.5 or (p95 is not None and p95 >= 1000))


def test_incidents(spark, case):
    runs = incidents_of(case.gold)
    assert_same(jobs.incident_windows(spark, case.folder), runs)
    keyed = {(g["service"], g["minute_bucket"]): g for g in case.gold}
    timeline, impact = [], []
    for run in runs:
        m = run["incident_start"] - 5 * MIN
        while m < run["incident_end"]:
            g = keyed.get((run["service"], m))
            if g:
                timeline.append(dict(g, incident_start=run["incident_start"], degraded=degraded(g)))
            m += MIN
        rows = [r for r in case.silver_rows if r["service"] == run["service"] and r["event_ts"] is not None
                and run["incident_start"] <= r["event_ts"] < run["incident_end"]]
        errs = [r for r in rows if r["status_code"] is not None and r["status_code"] >= 500]
        h = health(rows, "requests", "errors")
        impact.append(dict(service=run["service"], incident_start=run["incident_start"], **h,
                           endpoints=sorted({r["endpoint"] for r in errs if r["endpoint"] is not None}),
                           regions=sorted({r["region"] for r in errs if r["region"] is not None})))
    assert_same(jobs.incident_timeline(spark, case.folder), timeline)
    assert_same(jobs.incident_impact(spark, case.folder), impact)
    pairs = []
    for a in runs:
        for b in runs:
            if a["service"] < b["service"]:
                lo, hi = max(a["incident_start"], b["incident_start"]), min(a["incident_end"], b["incident_end"])
                if lo < hi:
                    pairs.append(dict(service_a=a["service"], start_a=a["incident_start"], service_b=b["service"],
                                      start_b=b["incident_start"], overlap_minutes=int((hi - lo) / MIN)))
    assert_same(jobs.concurrent_incidents(spark, case.folder), pairs)


def test_recent_errors_and_causes(spark, case):
    errs = [r for r in recent_rows(case) if r["status_code"] is not None and r["status_code"] >= 500]
    groups = defaultdict(list)
    for r in errs:
        groups[(r["service"], r["message"])].append(r)
    per_svc = defaultdict(list)
    for (s, m), rows in groups.items():
        per_svc[s].append(dict(service=s, message=m, errors=len(rows), first_seen=min(r["event_ts"] for r in rows),
                               last_seen=max(r["event_ts"] for r in rows)))
    want = []
    for s, items in per_svc.items():
        items.sort(key=lambda x: (-x["errors"], x["message"] is None, x["message"] or ""))
        want += [dict(x, rank=i + 1) for i, x in enumerate(items[:3])]
    assert_same(jobs.recent_error_messages(spark, case.folder), want)

    groups = defaultdict(list)
    for r in errs:
        groups[(r["service"], r["dependency"], r["message"])].append(r)
    totals = Counter(r["service"] for r in errs)
    cands = defaultdict(list)
    for (s, d, m), rows in groups.items():
        cands[s].append(dict(service=s, dependency=d, message=m, errors=len(rows),
                             status_500=sum(r["status_code"] == 500 for r in rows),
                             status_503=sum(r["status_code"] == 503 for r in rows),
                             p95_latency_ms=brute.interpolated([r["latency_ms"] for r in rows], 0.95),
                             share=len(rows) / totals[s]))
    want, suspects = [], []
    for s, items in cands.items():
        items.sort(key=lambda x: (-x["share"], x["dependency"] is None, x["dependency"] or "",
                                  x["message"] is None, x["message"] or ""))
        ranked = [dict(x, rank=i + 1) for i, x in enumerate(items)]
        want += ranked
        named = [x for x in ranked if x["dependency"] is not None]
        if named:
            suspects.append(named[0])
    assert_same(jobs.root_cause_candidates(spark, case.folder), want)
    assert_same(jobs.suspected_cause(spark, case.folder), suspects)


def test_slowest_requests(spark, case):
    per = defaultdict(list)
    for r in case.silver_rows:
        if r["latency_ms"] is not None and r["service"] is not None:
            per[r["service"]].append(r)
    want = []
    for s, rows in per.items():
        rows.sort(key=lambda r: (-r["latency_ms"], r["event_ts"] is None,
                                 -(r["event_ts"].timestamp() if r["event_ts"] else 0),
                                 r["event_id"] is None, r["event_id"] or ""))
        want += [dict(r, rank=i + 1) for i, r in enumerate(rows[:5])]
    assert_same(jobs.top_slowest_requests(spark, case.folder), want)


def test_dedup_and_timing_audits(spark, case):
    groups = defaultdict(list)
    for r in case.typed:
        groups[r["event_id"]].append(r)
    want = []
    for k, rows in groups.items():
        if len(rows) >= 2:
            content = {tuple(r[c] for c in brute.SILVER_COLUMNS if c not in ("event_id", "landed_at")) for r in rows}
            want.append(dict(event_id=k, copies=len(rows), first_landed_at=min(r["landed_at"] for r in rows),
                             winner_landed_at=max(r["landed_at"] for r in rows), content_changed=len(content) > 1))
    assert_same(jobs.dedup_decisions(spark, case.folder), want)

    per = defaultdict(list)
    for r in case.silver_rows:
        per[r["service"]].append(r)
    want = []
    for s, rows in per.items():
        delays = [(r["landed_at"] - r["event_ts"]) / dt.timedelta(microseconds=1) / 1e6
                  for r in rows if r["event_ts"] is not None]
        want.append(dict(service=s, events=len(rows), late_events=sum(d > 60 for d in delays),
                         early_events=sum(d < 0 for d in delays), max_delay_seconds=max(delays) if delays else None))
    assert_same(jobs.late_arrival_report(spark, case.folder), want)

    want = []
    for r in case.silver_rows:
        if r["event_ts"] is not None:
            skew = (r["landed_at"] - r["event_ts"]) / dt.timedelta(microseconds=1) / 1e6
            if r["event_ts"] > r["landed_at"] or skew > 86400:
                want.append(dict(r, skew_seconds=skew))
    assert_same(jobs.clock_skew_events(spark, case.folder), want,
                ["event_id", "service", "event_ts", "landed_at", "skew_seconds"])


def test_channel_audits(spark, case):
    rec = case.records
    reasons = [brute.classify(t)[0] for t in rec.raw_payload]
    rec = rec.assign(rejected=[x is not None for x in reasons], reason=reasons)
    want = []
    for ch, g in rec.groupby("channel"):
        landed = g[~g.rejected]
        want.append(dict(channel=ch, records=len(g), rejected=int(g.rejected.sum()), landed=len(landed),
                         last_offset=int(landed.offset_token.max()) if len(landed) else None))
    assert_same(jobs.ingest_progress_report(spark, case.folder), want)

    gaps, resume = [], []
    for ch, g in rec.groupby("channel"):
        offs = sorted(set(int(x) for x in g.offset_token))
        contiguous = offs[0]
        while contiguous + 1 in set(offs):
            contiguous += 1
        resume.append(dict(channel=ch, first_offset=offs[0], contiguous_through=contiguous, max_offset=offs[-1],
                           distinct_offsets=len(offs)))
        for a, b in zip(offs, offs[1:]):
            if b > a + 1:
                gaps.append(dict(channel=ch, gap_start=a + 1, gap_end=b - 1, missing=b - a - 1))
    assert_same(jobs.ingest_gap_detection(spark, case.folder), gaps)
    assert_same(jobs.resume_offsets(spark, case.folder), resume)

    rec = rec.assign(minute=rec.landed_at.dt.floor("min"))
    want = [dict(channel=c, landed_minute=m, records=len(g), distinct_offsets=g.offset_token.nunique())
            for (c, m), g in rec.groupby(["channel", "minute"])]
    assert_same(jobs.ingest_rate_per_minute(spark, case.folder), want)

    rejected = rec[rec.rejected]
    want = [dict(raw_payload=r.raw_payload, landed_at=r.landed_at, channel=r.channel, offset_token=r.offset_token,
                 reason=r.reason) for r in rejected.itertuples()]
    from tidewatch.sources import bronze as B
    from tidewatch.sources.channel import read_log_records
    assert_same(B.rejected(read_log_records(spark, case.folder)), want)


def test_channel_reconciliation(spark, case):
    st = case.status.sort_values(["sent", "polled_at"]).groupby("channel").tail(1)
    offsets = case.records.groupby("channel").offset_token.apply(lambda s: set(int(x) for x in s)).to_dict()
    want = []
    channels = set(st.channel) | set(offsets)
    for ch in channels:
        row = st[st.channel == ch]
        if len(row):
            r = row.iloc[0]
            sent, errors = int(r.sent), int(r.append_errors)
            try:
                committed = int(r.committed_offset_token) if r.committed_offset_token is not None else None
            except ValueError:
                committed = None
            landed = len([o for o in offsets.get(ch, set()) if o <= sent]) if ch in offsets else None
            want.append(dict(channel=ch, reported_sent=sent, reported_errors=errors, committed_offset=committed,
                             landed_offsets=landed, unaccounted=None if landed is None else sent - errors - landed))
        else:
            want.append(dict(channel=ch))
    assert_same(jobs.channel_reconciliation(spark, case.folder), want)


def test_bronze_shape_audits(spark, case):
    n = len(case.bronze)
    with_key, nulls = Counter(), Counter()
    for b in case.bronze:
        for k, v in b["obj"].items():
            with_key[k] += 1
            nulls[k] += v is None
    from tidewatch.functions.payload import EXPECTED_KEYS
    keys = set(EXPECTED_KEYS) | set(with_key)
    want = [dict(key_name=k, expected=k in EXPECTED_KEYS, rows_with_key=with_key[k], rows_null=nulls[k],
                 rows_absent=n - with_key[k]) for k in keys]
    assert_same(jobs.payload_key_drift(spark, case.folder), want)

    per = defaultdict(list)
    for b in case.bronze:
        per[(b["channel"], brute.as_text(b["obj"], "event_id"))].append(b["landed_at"]) \
            if isinstance(b["obj"].get("event_id"), str) else None
    chans = defaultdict(list)
    for (c, _), lands in per.items():
        chans[c].append(lands)
    want = []
    for c, ids in chans.items():
        spans = [(max(x) - min(x)) / pd.Timedelta(microseconds=1) / 1e6 for x in ids if len(x) >= 2]
        want.append(dict(channel=c, deliveries=sum(len(x) for x in ids), distinct_ids=len(ids),
                         redelivered_ids=len(spans), max_redelivery_seconds=max(spans) if spans else 0.0))
    assert_same(jobs.duplicate_delivery_report(spark, case.folder), want)


def test_catalog_audits(spark, case):
    cat = case.catalog
    names = set(cat.service)
    counts = Counter(r["service"] for r in case.silver_rows)
    fold = {s.lower(): s for s in names}
    want = [dict(service=s, events=n, canonical=None if s is None else fold.get(s.strip().lower()))
            for s, n in counts.items() if s not in names]
    assert_same(jobs.service_name_anomalies(spark, case.folder), want)

    eps = {r.service: set(r.endpoints) for r in cat.itertuples()}
    viol = Counter((r["service"], r["endpoint"]) for r in case.silver_rows
                   if r["service"] in eps and (r["endpoint"] is None or r["endpoint"] not in eps[r["service"]]))
    want = [dict(service=s, endpoint=e, events=n) for (s, e), n in viol.items()]
    assert_same(jobs.endpoint_catalog_violations(spark, case.folder), want)

    cut = case.as_of - 5 * MIN
    recent = {g["service"] for g in case.gold if g["minute_bucket"] is not None and g["minute_bucket"] >= cut}
    want = []
    for r in cat.itertuples():
        retired = ts(r.retired_at)
        if (retired is None or retired > case.as_of) and r.service not in recent:
            seen = [g["minute_bucket"] for g in case.gold if g["service"] == r.service and g["minute_bucket"]]
            want.append(dict(service=r.service, team=r.team, tier=r.tier, last_seen_bucket=max(seen) if seen else None))
    assert_same(jobs.silent_services(spark, case.folder), want)


def test_semantic_and_rates(spark, case):
    per = defaultdict(list)
    for g in case.gold:
        per[g["service"]].append(g)
    want, comp = [], []
    for s, gs in per.items():
        r, e = sum(g["request_count"] for g in gs), sum(g["error_count"] for g in gs)
        avg = float(np.mean([g["error_rate"] for g in gs]))
        p = [g["p95_latency_ms"] for g in gs if g["p95_latency_ms"] is not None]
        want.append(dict(service=s, total_requests=r, total_errors=e, avg_error_rate=avg,
                         worst_p95_latency=max(p) if p else None))
        comp.append(dict(service=s, pooled_error_rate=e / r, avg_error_rate=avg, difference=avg - e / r))
    assert_same(jobs.semantic_metrics_by_service(spark, case.folder), want)
    assert_same(jobs.synonym_query(spark, case.folder), want)
    assert_same(jobs.error_rate_comparison(spark, case.folder), comp)


def test_late_data_changed_buckets(spark, case):
    landed = sorted(case.records.landed_at)
    cutoff = landed[(len(landed) - 1) // 2]
    early = brute.gold(brute.silver(case.records[case.records.landed_at <= cutoff]))
    late = brute.gold(case.silver)

    def keyed(df):
        out = {}
        for r in df.to_dict("records"):
            key = (r["service"], ts(r["minute_bucket"]))
            out[key] = tuple(None if (isinstance(v, float) and np.isnan(v)) else v
                             for v in (r["request_count"], r["error_count"], r["error_rate"], r["p95_latency_ms"]))
        return out

    b, a = keyed(early), keyed(late)
    want = []
    for k in set(a) | set(b):
        if k in a and k in b and a[k] == b[k]:
            continue
        change = "added" if k not in b else "removed" if k not in a else "changed"
        want.append(dict(service=k[0], minute_bucket=k[1], change=change,
                         request_count_before=b[k][0] if k in b else None,
                         request_count_after=a[k][0] if k in a else None))
    assert_same(jobs.late_data_changed_buckets(spark, case.folder), want)


def test_approximations_stay_within_bounds(spark, case):
    recent = recent_rows(case)
    per = defaultdict(list)
    for r in recent:
        per[r["service"]].append(r["latency_ms"])
    got = {r.service: r for r in jobs.approx_recent_p95(spark, case.folder).collect()}
    for s, lat in per.items():
        vals = sorted(x for x in lat if x is not None)
        assert got[s].events == len(lat)
        if not vals:
            assert got[s].p95_estimate is None
            continue
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == got[s].p95_estimate]
        assert ranks and any(abs(rk - 0.95 * n) <= 0.01 * n + 1 for rk in ranks)

    traces = defaultdict(set)
    for r in case.silver_rows:
        if r["trace_id"] is not None:
            traces[r["service"]].add(r["trace_id"])
    for r in jobs.approx_distinct_traces(spark, case.folder).collect():
        exact = len(traces.get(r.service, set()))
        assert abs(r.distinct_traces_estimate - exact) <= 0.05 * exact

    errs = [r for r in case.silver_rows if r["status_code"] is not None and r["status_code"] >= 500]
    total = len(errs)
    counts = Counter(r["message"] for r in errs if r["message"] is not None)
    got = {r.message: r.errors_estimate for r in jobs.approx_top_error_messages(spark, case.folder).collect()}
    for m, c in counts.items():
        if c >= 0.01 * total:
            assert m in got
        if c < 0.005 * total:
            assert m not in got
    for m, est in got.items():
        assert abs(est - counts[m]) <= 0.005 * total


def test_error_budget_burn(spark, case):
    targets = {1: 0.999, 2: 0.995, 3: 0.99}
    tiers = {r.service: int(r.tier) for r in case.catalog.itertuples()}

    def totals(minutes):
        out = defaultdict(lambda: [0, 0])
        for g in case.gold:
            if g["minute_bucket"] is not None and g["minute_bucket"] >= case.as_of - minutes * MIN:
                out[g["service"]][0] += g["request_count"]
                out[g["service"]][1] += g["error_count"]
        return out

    short, long = totals(5), totals(60)
    want = []
    for svc, (req, err) in long.items():
        if svc not in tiers:
            continue
        target = targets.get(tiers[svc], 0.99)
        budget = 1 - target
        rs, es = short.get(svc, [0, 0])
        rate_s = es / rs if rs else 0.0
        rate_l = err / req if req else 0.0
        want.append(dict(service=svc, tier=tiers[svc], slo_target=target, requests_short=rs, error_rate_short=rate_s,
                         burn_rate_short=rate_s / budget, requests_long=req, error_rate_long=rate_l,
                         burn_rate_long=rate_l / budget,
                         page=rate_s / budget >= 14.4 and rate_l / budget >= 14.4))
    assert_same(jobs.error_budget_burn(spark, case.folder), want)


def test_team_health(spark, case):
    teams = {r.service: r.team for r in case.catalog.itertuples()}
    per = defaultdict(lambda: [0, 0])
    for g in case.gold:
        if g["minute_bucket"] is not None and g["minute_bucket"] >= case.as_of - 5 * MIN and g["service"] in teams:
            per[g["service"]][0] += g["request_count"]
            per[g["service"]][1] += g["error_count"]
    by_team = defaultdict(list)
    for svc, (req, err) in per.items():
        by_team[teams[svc]].append((svc, req, err, err / req if req else 0.0))
    want = []
    for team, rows in by_team.items():
        worst = sorted(rows, key=lambda r: (-r[3], r[0]))[0]
        req, err = sum(r[1] for r in rows), sum(r[2] for r in rows)
        want.append(dict(team=team, services=len(rows), requests=req, errors=err, error_rate=err / req if req else 0.0,
                         worst_service=worst[0], worst_error_rate=worst[3]))
    assert_same(jobs.team_health(spark, case.folder), want)


def test_liveness_and_feed(spark, case):
    as_of = case.records.landed_at.max().to_pydatetime()

    def crossed(a, b):
        return int((b.replace(microsecond=0) - a.replace(microsecond=0)).total_seconds())

    per = defaultdict(lambda: [None, None])
    for b in case.bronze:
        svc = b["obj"].get("service")
        if not isinstance(svc, str):
            continue
        landed = ts(b["landed_at"])
        slot = 0 if b["obj"].get("level") == "HEARTBEAT" else 1
        per[svc][slot] = landed if per[svc][slot] is None else max(per[svc][slot], landed)
    want = [dict(service=s, last_heartbeat_at=h, last_request_at=r,
                 quiet_seconds=crossed(max(x for x in (h, r) if x is not None), as_of)) for s, (h, r) in per.items()]
    assert_same(jobs.service_liveness(spark, case.folder), want)

    newest = sorted(case.bronze, key=lambda b: (ts(b["landed_at"]), [-ord(c) for c in b["channel"]], b["offset_token"]),
                    reverse=True)[:15]
    want = [dict(service=brute.as_text(b["obj"], "service"), level=brute.as_text(b["obj"], "level"),
                 status_code=brute.as_whole(b["obj"], "status_code"), endpoint=brute.as_text(b["obj"], "endpoint"),
                 seconds_ago=crossed(ts(b["landed_at"]), as_of)) for b in newest]
    assert_same(jobs.live_feed(spark, case.folder), want)


def test_payload_quality(spark, case):
    want = []
    for field, typer, numeric in (("event_ts", brute.as_utc, False), ("status_code", brute.as_whole, True),
                                  ("latency_ms", brute.as_whole, True)):
        absent = uncastable = from_text = rounded = 0
        for b in case.bronze:
            v = b["obj"].get(field)
            if v is None:
                absent += 1
                continue
            typed = typer(b["obj"], field)
            if typed is None:
                uncastable += 1
                continue
            from_text += isinstance(v, str)
            if numeric:
                try:
                    from decimal import Decimal
                    d = Decimal(v.strip() if isinstance(v, str) else repr(v))
                    rounded += d != d.to_integral_value()
                except ArithmeticError:
                    pass
        want.append(dict(field=field, absent=absent, uncastable=uncastable, from_text=from_text, rounded=rounded))
    assert_same(jobs.payload_quality_report(spark, case.folder), want)


def test_incident_report_and_summary(spark, case):
    runs = incidents_of(case.gold)
    want, summary = [], defaultdict(list)
    for run in runs:
        rows = [r for r in case.silver_rows if r["service"] == run["service"] and r["event_ts"] is not None
                and run["incident_start"] <= r["event_ts"] < run["incident_end"]]
        errs = [r for r in rows if r["status_code"] is not None and r["status_code"] >= 500]
        pairs = Counter((r["dependency"], r["message"]) for r in errs)
        ranked = sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0][0] is None, kv[0][0] or "",
                                                       kv[0][1] is None, kv[0][1] or ""))
        named = [k for k, _ in ranked if k[0] is not None]
        h = health(rows, "requests", "errors")
        minutes = [run["incident_start"] + i * MIN for i in range(run["minutes"])]
        want.append(dict(run, **h, timeline=minutes, suspected_dependency=named[0][0] if named else None,
                         suspected_message=named[0][1] if named else None))
        summary[run["service"]].append(run)
    cols = ["service", "incident_start", "incident_end", "requests", "errors", "error_rate", "p95_latency_ms",
            "timeline", "suspected_dependency", "suspected_message"]
    assert_same(jobs.incident_report(spark, case.folder), want, cols)
    want = [dict(service=s, incidents=len(rs), degraded_minutes=sum(r["minutes"] for r in rs),
                 longest_minutes=max(r["minutes"] for r in rs), first_start=min(r["incident_start"] for r in rs),
                 last_end=max(r["incident_end"] for r in rs)) for s, rs in summary.items()]
    assert_same(jobs.incident_summary_by_service(spark, case.folder), want)


def test_latency_baseline_anomalies(spark, case):
    import math

    keyed = [g for g in case.gold if g["service"] is not None and g["minute_bucket"] is not None]
    by_svc = defaultdict(list)
    for g in keyed:
        by_svc[g["service"]].append(g)

    def median(xs):
        return brute.interpolated(xs, 0.5)

    def surprise(k, n, p):
        p = max(p, 0.001)
        q = k / n if n else 0.0
        if n == 0 or q <= p or p >= 1:
            return 0.0
        kl = (q * math.log(q / p) if q > 0 else 0.0) + ((1 - q) * math.log((1 - q) / (1 - p)) if q < 1 else 0.0)
        return n * kl

    want = []
    for svc, gs in by_svc.items():
        base_p95 = median([g["p95_latency_ms"] for g in gs])
        base_err = sum(g["error_count"] for g in gs) / sum(g["request_count"] for g in gs)
        mad_p95 = median([abs(g["p95_latency_ms"] - base_p95) for g in gs if g["p95_latency_ms"] is not None])
        for g in gs:
            p95 = g["p95_latency_ms"]
            ls = None if p95 is None or base_p95 is None or mad_p95 is None else (p95 - base_p95) / max(mad_p95 * 1.4826, 1e-9)
            lat_bad = ls is not None and ls >= 3.5 and p95 >= 2 * base_p95
            err_bad = surprise(g["error_count"], g["request_count"], base_err) >= 9.2
            want.append(dict(service=svc, minute_bucket=g["minute_bucket"], request_count=g["request_count"],
                             error_rate=g["error_rate"], p95_latency_ms=p95, baseline_p95_ms=base_p95,
                             baseline_error_rate=base_err, anomalous=lat_bad or err_bad))
    cols = ["service", "minute_bucket", "request_count", "error_rate", "p95_latency_ms", "baseline_p95_ms",
            "baseline_error_rate", "anomalous"]
    assert_same(jobs.latency_baseline_anomalies(spark, case.folder), want, cols)


def test_anomalies_find_the_fault_minutes(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    flags = {(r.service, r.minute_bucket): r.anomalous for r in jobs.latency_baseline_anomalies(spark, folder).collect()}
    degraded = [(r.service, r.minute_bucket) for r in jobs.degraded_minutes(spark, folder).collect() if r.degraded]
    busy = {(r.service, r.minute_bucket) for r in jobs.gold_layer(spark, folder).collect() if r.request_count >= 5}
    hits = [k for k in degraded if k in busy]
    assert hits, "the test data holds fault episodes"
    recall = sum(flags.get(k, False) for k in hits) / len(hits)
    false_alarms = sum(flags.get(k, False) for k in busy if k not in set(degraded)) / max(1, len(busy))
    assert recall >= 0.8 and false_alarms <= 0.05
