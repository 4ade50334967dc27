"""Payloads are parsed once, whole JSON values alone land, and events stay where they are when few keys are looked up."""

from __future__ import annotations

from pyspark.sql import functions as F

from fixtures import raw, records
from tidewatch.functions import payload as P
from tidewatch.operators import incidents as I
from tidewatch.plans import jobs
from tidewatch.plans.layers import Layers
from tidewatch.sources import channel


def test_text_with_brackets_is_told_from_text_that_goes_on_after_its_value(spark):
    # Made up for the test: brackets within strings and arrays, and text that closes what is put around it.
    kept = ['{"message": "a ] b"}', '{"a": [1, 2]}', ' \t{"a": 1}\n']
    refused = ['{"a": 1}] [{"b": 1}', '{"a": 1}], "b": [2', '{"a": 1}, {"b": 2}', "[1], [2]"]
    parsed = spark.createDataFrame([(t,) for t in kept + refused], "t string").select(
        F.to_json(P.parse_payload("t")).alias("json"), P.is_landable(P.parse_payload("t"), "t").alias("lands")).collect()
    assert [r.json for r in parsed] == ['{"message":"a ] b"}', '{"a":[1,2]}', '{"a":1}'] + [None] * len(refused)
    assert [r.lands for r in parsed] == [True] * len(kept) + [False] * len(refused)


def test_events_are_not_shuffled_to_find_those_within_incidents(spark):
    failing = [raw('{"event_id": "%d", "service": "cart", "level": "ERROR", "status_code": 500, '
                   '"event_ts": "2026-03-02T08:00:0%dZ"}' % (i, i), offset=i) for i in range(3)]
    typed = Layers(records(spark, failing)).typed
    runs = I.incident_windows(I.degraded_minutes(Layers(records(spark, failing)).gold))
    found = I.within_incidents(typed, I.covered_minutes(runs))
    assert found.count() == 3
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_deliveries_are_read_once_for_gold_and_for_the_events_found_by_it(spark, monkeypatch):
    deliveries = records(spark, [
        raw('{"event_id": "%d", "service": "cart", "region": "r%d", "level": "ERROR", "status_code": 500, '
            '"event_ts": "2026-03-02T08:%d0:00Z"}' % (i, i, i), offset=i) for i in range(3)])
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(channel, "read_log_records", lambda *_: deliveries.mapInArrow(counted, deliveries.schema))
    assert [tuple(r) for r in jobs.region_health(spark, "").collect()] == [("cart", "r2", 1, 1, 1.0, None)]
    assert [r.requests for r in jobs.incident_impact(spark, "").collect()] == [1, 1, 1]
    assert jobs.incident_report(spark, "").count() == 3
    assert seen.value == 3 * 3
