"""Small building blocks: appending arbitrary events, named layers, error flags, per-layer lag."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from compare import rows_of
from fixtures import at, golden_rows, records
from tidewatch.functions.timeutil import floor_to
from tidewatch.operators import dashboard as D
from tidewatch.operators import health as H
from tidewatch.operators import silver as S
from tidewatch.plans.layers import Layers
from tidewatch.sources import bronze as B
from tidewatch.sources.channel import read_log_records
from tidewatch.sources import tables as TB


def test_as_bronze_from_text_and_structs(spark):
    text = spark.createDataFrame([('{"event_id": "x", "level": "INFO", "status_code": 503}',), ("[1]",)], "payload string")
    rows = S.flatten_events(B.as_bronze(text, landed_at=F.lit(at("12:00:00")))).collect()
    assert [(r.event_id, r.status_code, r.landed_at) for r in rows] == [("x", 503, at("12:00:00"))]
    structs = spark.createDataFrame([(("y", "WARN", 200),)],
                                    "payload struct<event_id: string, level: string, status_code: long>")
    bronze = B.as_bronze(structs)
    row = S.flatten_events(bronze).collect()[0]
    assert (row.event_id, row.log_level, row.status_code) == ("y", "WARN", 200)
    assert row.landed_at is not None, "landing time defaults to now"


def test_materialize_and_read_named_layers(spark, scratch):
    store = TB.TableStore(spark, os.path.join(scratch, "named-" + uuid.uuid4().hex[:8]), prefix="n" + uuid.uuid4().hex[:6])
    gold = Layers(records(spark, golden_rows())).gold
    out = TB.materialize_layer(store, gold, "gold")
    again = TB.materialize_layer(store, gold, "gold")
    assert out.count() == again.count() == 5
    assert TB.read_layer(store, "gold").count() == 5 and store.description("gold")


def test_error_flags_ignore_level(spark):
    silver = Layers(records(spark, golden_rows())).silver
    flags = {r.event_id: r.is_error for r in H.flag_errors(silver).collect()}
    assert flags["c"] is False and flags["d"] is True and flags["g"] is False


def test_layer_lag(spark):
    gold = Layers(records(spark, golden_rows())).gold
    as_of = F.lit("2024-01-01 12:05:00").cast("timestamp_ntz")
    assert D.layer_lag(gold, "minute_bucket", as_of).collect()[0].seconds_behind == 180
    assert D.layer_lag(gold.limit(0), "minute_bucket", as_of).collect()[0].seconds_behind is None


def test_a_layer_takes_the_description_it_is_given(spark, scratch):
    store = TB.TableStore(spark, os.path.join(scratch, "described-" + uuid.uuid4().hex[:8]), prefix="d" + uuid.uuid4().hex[:6])
    for text in ("Gold of one team's services", r"Now with a \ in it"):
        TB.materialize_layer(store, spark.range(3), "gold", text)
        assert store.description("gold") == text
    TB.materialize_layer(store, spark.range(3), "gold")
    assert store.description("gold") == text


def test_latest_among_equals_filtering_all_of_silver(spark):
    typed = Layers(records(spark, golden_rows())).typed
    for start in ("12:00:00", "12:01:00", "12:02:00", "12:02:30"):
        # The copy of `h` at 12:01 and one of the two without an id lose, wherever the minutes begin.
        wanted = lambda events: events.where((F.col("event_ts") >= F.lit(at(start)).cast("timestamp_ntz"))
                                             & (F.col("event_ts") < F.lit(at("12:02:30")).cast("timestamp_ntz") + F.expr("INTERVAL 1 SECOND")))
        assert rows_of(S.latest_among(typed, wanted)) == rows_of(wanted(S.dedup_latest(typed)))


def test_latency_counts_give_the_percentiles_of_any_span(spark, sf_small):
    silver = Layers(read_log_records(spark, sf_small)).silver.checkpoint()
    counts = H.latency_counts(silver).checkpoint()
    hours = H.health_from_counts(counts.withColumn("hour_bucket", floor_to("hour", "minute_bucket")), ["service", "hour_bucket"])
    by_hour = H.hourly_health(silver)
    assert rows_of(hours.toDF(*by_hour.columns)) == rows_of(by_hour)
    days = H.health_from_counts(counts.withColumn("day", F.to_date("minute_bucket")), ["service", "day"], (50, 95, 99))
    assert rows_of(days) == rows_of(H.daily_summary(silver).drop("endpoints", "regions"))
