"""The golden fixture end to end: Silver, Gold, the dashboard and the semantic rates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixtures import at, golden_rows, records
from tidewatch.operators import dashboard as D
from tidewatch.operators import semantic as SEM
from tidewatch.plans.layers import Layers


@pytest.fixture(scope="module")
def layers(spark):
    return Layers(records(spark, golden_rows()))


def _ts(clock):
    return F.lit(at(clock).isoformat(sep=" ")).cast("timestamp_ntz")


def test_silver_keeps_the_expected_rows(layers):
    rows = layers.silver.collect()
    assert len(rows) == 9
    by_id = {r.event_id: r for r in rows}
    assert set(by_id) == {"a", "b", "c", "g", "d", "e", "h", "i", None}
    assert by_id["a"].latency_ms == 10, "a later heartbeat copy must not displace the event"
    assert by_id["e"].status_code == 503 and by_id["e"].latency_ms == 3000, "latest copy wins"
    assert by_id["h"].event_ts == at("12:02:10")
    assert by_id[None].latency_ms == 90, "all NULL ids collapse to the latest copy"
    assert "f" not in by_id, "a missing level is dropped"


def test_gold_matches_the_golden_table(layers):
    got = {(r.service, r.minute_bucket): (r.request_count, r.error_count, r.error_rate, r.p95_latency_ms)
           for r in layers.gold.collect()}
    assert got == {
        ("auth", at("12:00:00")): (1, 0, 0.0, None),
        ("cart", at("12:00:00")): (4, 1, 0.25, 38.5),
        ("cart", at("12:01:00")): (1, 1, 1.0, 3000.0),
        ("inventory", at("12:00:00")): (1, 1, 1.0, 4000.0),
        ("search", at("12:02:00")): (2, 0, 0.0, 89.0),
    }


def test_worst_service_and_the_inclusive_cutoff(layers):
    recent = D.recent_health(layers.serving, _ts("12:05:00"))
    worst = D.worst_service(recent).collect()
    assert [w.service for w in worst] == ["inventory"]
    cart = [r for r in recent.collect() if r.service == "cart"][0]
    assert cart.error_rate == pytest.approx(0.4)
    later = D.worst_service(D.recent_health(layers.serving, _ts("12:05:01"))).collect()
    assert later[0].service == "cart" and later[0].error_rate == 1.0


def test_two_error_rates_differ(layers):
    by_service = {r.service: r for r in SEM.semantic_query(layers.serving, SEM.ALL_METRICS, ["service"]).collect()}
    assert by_service["cart"].avg_error_rate == pytest.approx(0.625)
    assert by_service["cart"].total_requests == 5


def test_empty_input_gives_null_freshness_and_no_worst(spark):
    empty = Layers(records(spark, []))
    fresh = {r.layer: r.seconds_behind for r in D.layer_freshness(
        empty.bronze, empty.silver, empty.gold, empty.serving, _ts("12:00:00")).collect()}
    assert fresh == {"Bronze": None, "Silver": None, "Gold": None, "Serving": None}
    assert D.worst_service(D.recent_health(empty.serving, _ts("12:00:00"))).count() == 0


def test_zero_request_rows_pool_to_zero(spark):
    serving = spark.createDataFrame([("x", at("12:00:00"), 0, 0, 0.0, None)],
                                    "service string, minute_bucket timestamp_ntz, request_count long, "
                                    "error_count long, error_rate double, p95_latency_ms double")
    row = D.recent_health(serving, _ts("12:01:00")).collect()[0]
    assert row.error_rate == 0.0


def test_summary_text(spark):
    worst = spark.createDataFrame([("inventory-service", 10, 8, 0.839385, 5065.3)],
                                  "service string, requests long, errors long, error_rate double, "
                                  "p95_latency_ms double")
    text = D.worst_service_summary(worst).collect()[0].summary
    assert text == "Worst service right now: inventory-service — 83.9% error rate, P95 latency 5065ms"
    no_p95 = worst.withColumn("p95_latency_ms", F.lit(None).cast("double"))
    assert D.worst_service_summary(no_p95).collect()[0].summary.endswith("P95 latency nanms")
