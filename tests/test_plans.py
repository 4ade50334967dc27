"""Physical plans: no Python in the data path, pruned scans, pre-reduced shuffles."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tidewatch.plans import build, jobs
from tidewatch.sources.channel import read_log_records, spread
from tidewatch.sources.tables import TableStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["gold_layer", "recent_health", "incident_report", "payload_key_drift",
                                  "late_data_changed_buckets", "root_cause_candidates"])
def test_no_python_in_the_plan(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_offset_audits_read_only_their_columns(spark, sf_small):
    plan = _plan(jobs.ingest_rate_per_minute(spark, sf_small))
    assert "ReadSchema: struct<landed_at:timestamp_ntz,channel:string,offset_token:bigint>" in plan
    assert "raw_payload" not in plan


def test_deliveries_are_dealt_over_tasks_without_a_sort(spark, sf_small):
    plan = _plan(spread(spark.read.parquet(os.path.join(sf_small, "log_records.parquet")).coalesce(1)))
    assert "hashpartitioning" in plan and "RoundRobin" not in plan


def test_dedup_is_reduced_before_the_shuffle(spark, sf_small):
    plan = _plan(jobs.silver_layer(spark, sf_small))
    assert "partial_max" in plan
    assert plan.index("Exchange hashpartitioning(event_id") < plan.rindex("partial_max")


def test_gold_reads_no_messages(spark, sf_small):
    assert "$.message" not in _plan(jobs.gold_layer(spark, sf_small))
    assert "$.message" in _plan(jobs.silver_layer(spark, sf_small))


@pytest.fixture
def stored(spark, monkeypatch):
    """Every DataFrame that a job checkpoints."""
    frames = []
    frame = type(spark.range(1))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, eager=True: frames.append(df) or checkpoint(df, eager))
    return frames


@pytest.mark.parametrize("name", ["recent_health", "worst_service", "rank_services", "silent_services", "team_health",
                                  "layer_freshness", "layer_row_count", "region_health", "true_recent_p95",
                                  "approx_recent_p95", "incident_impact", "recent_error_messages"])
def test_recent_queries_store_no_events(spark, sf_small, name, stored):
    getattr(jobs, name)(spark, sf_small)
    assert stored and all(df.columns == ["event_id"] or "event_id" not in df.columns for df in stored)


@pytest.mark.parametrize("name", ["incident_report", "root_cause_candidates"])
def test_causes_store_only_the_events_they_explain(spark, sf_small, name, stored):
    getattr(jobs, name)(spark, sf_small)
    silver = jobs.silver_layer(spark, sf_small).count()
    events = [df.count() for df in stored if "event_id" in df.columns and len(df.columns) > 1]
    assert len(events) == 1 and 0 < events[0] < silver / 4


def test_live_feed_is_a_top_k(spark, sf_small):
    assert "TakeOrderedAndProject" in _plan(jobs.live_feed(spark, sf_small))


def test_slowest_requests_limit_per_partition(spark, sf_small):
    assert "WindowGroupLimit" in _plan(jobs.top_slowest_requests(spark, sf_small))


def test_stored_reads_prune_and_push_down(spark, scratch, sf_small):
    store = TableStore(spark, os.path.join(scratch, "plans-" + uuid.uuid4().hex[:8]), prefix="p" + uuid.uuid4().hex[:6])
    build.build_all(store, read_log_records(spark, sf_small))
    serving = _plan(store.read("serving").where(F.col("service") == "storefront-edge").select("minute_bucket"))
    assert "PushedFilters: [IsNotNull(service), EqualTo(service,storefront-edge)]" in serving
    silver = _plan(store.read("silver").where(F.col("time_part") == "2026-03-02-08").select("event_id"))
    assert "PartitionFilters: [isnotnull(time_part" in silver and "ReadSchema: struct<event_id:string>" in silver
