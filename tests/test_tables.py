"""Stored layers: descriptions, reruns, the atomic Serving swap, backfills and invariant checks."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from compare import rows_of
from fixtures import at, golden_rows, records
from tidewatch import schemas
from tidewatch.operators import audit as AU
from tidewatch.operators import dashboard as D
from tidewatch.operators import incidents as I
from tidewatch.plans import build, jobs
from tidewatch.plans.layers import Layers, StoredLayers
from tidewatch.sources.channel import read_log_records
from tidewatch.sources.tables import TableStore


def _store(spark, scratch):
    return TableStore(spark, os.path.join(scratch, "tables-" + uuid.uuid4().hex[:8]), prefix="s" + uuid.uuid4().hex[:6])


def test_build_writes_described_layers_and_reruns_cleanly(spark, scratch, sf_small):
    store = _store(spark, scratch)
    recs = read_log_records(spark, sf_small)
    build.build_all(store, recs)
    first = [rows_of(build.read_silver(store)), rows_of(build.read_gold(store)),
             rows_of(store.read("serving").select(*schemas.GOLD_COLUMNS))]
    bronze_rows = store.read("bronze").count()
    for name in ("bronze", "silver", "gold", "serving"):
        assert store.description(name)
    build.build_all(store, recs)
    again = [rows_of(build.read_silver(store)), rows_of(build.read_gold(store)),
             rows_of(store.read("serving").select(*schemas.GOLD_COLUMNS))]
    assert again == first
    assert store.read("bronze").count() == 2 * bronze_rows, "Bronze appends on every load"
    assert first[1] == rows_of(Layers(recs).gold)


def test_serving_swap_is_a_new_location(spark, scratch):
    store = _store(spark, scratch)
    gold = Layers(records(spark, golden_rows())).gold
    first = store.publish_serving(gold)
    second = store.publish_serving(gold.where(F.col("service") != "auth"))
    assert first != second
    assert {r.service for r in store.read("serving").collect()} == {"cart", "inventory", "search"}
    assert spark.read.parquet(first).count() == 5, "readers of the old copy are not disturbed"


def test_backfill_replaces_exactly_the_range(spark, scratch):
    store = _store(spark, scratch)
    build.build_all(store, records(spark, golden_rows()))
    stale = spark.createDataFrame(
        [("ghost", at("12:01:00"), 9, 9, 1.0, 1.0, "2024-01-01-12")], build.GOLD_STORED)
    outside = spark.createDataFrame(
        [("ghost", at("12:03:00"), 9, 9, 1.0, 1.0, "2024-01-01-12")], build.GOLD_STORED)
    store.replace_partitions("gold", store.read("gold").unionByName(stale).unionByName(outside).checkpoint(),
                             build.PARTITION, ["2024-01-01-12"])
    store.publish_serving(build.read_gold(store))
    got = build.backfill_gold(store, at("12:00:00"), at("12:02:00"))
    expected = Layers(records(spark, golden_rows())).gold.where(F.col("minute_bucket") < at("12:02:00"))
    assert rows_of(got) == rows_of(expected)
    ghosts = {r.minute_bucket for r in build.read_gold(store).collect() if r.service == "ghost"}
    assert ghosts == {at("12:03:00")}, "in-range stale rows go, rows outside the range stay"
    assert "ghost" in {r.service for r in store.read("serving").collect()}


def test_layer_checks_fail_the_run(spark):
    layers = Layers(records(spark, golden_rows()))
    rows = AU.assert_consistent(AU.layer_consistency(layers.silver, layers.gold))
    assert all(r.passed for r in rows)
    broken = layers.silver.unionByName(layers.silver.limit(1))
    with pytest.raises(AU.LayerCheckFailed):
        AU.assert_consistent(AU.layer_consistency(broken, layers.gold))


def test_bronze_load_counts_rejects(spark, scratch):
    store = _store(spark, scratch)
    # Two refused deliveries, made up for the test: truncated JSON and a missing payload.
    rows = golden_rows() + [("{bad", dt.datetime(2024, 1, 1, 12, 9), "ch-0", 99), (None, at("12:09:00"), "ch-0", 100)]
    counts = build.load_bronze(store, records(spark, rows))
    assert counts == {"records": 16, "rejected": 2}
    assert store.read("bronze").count() == 14


def test_queries_run_on_stored_layers(spark, scratch):
    store = _store(spark, scratch)
    recs = records(spark, golden_rows())
    build.build_all(store, recs)
    stored, lazy = StoredLayers(store), Layers(recs)
    assert rows_of(D.recent_health(stored.serving, stored.newest_event_ts())) == \
        rows_of(D.recent_health(lazy.serving, lazy.newest_event_ts()))


def test_stored_tables_answer_like_the_raw_deliveries(spark, scratch, data_root):
    folder = os.path.join(data_root, "odd")
    store = _store(spark, scratch)
    build.build_all(store, read_log_records(spark, folder))
    kept = StoredLayers(store)
    runs = I.incident_windows(I.degraded_minutes(kept.gold))
    causes = I.cause_candidates(I.recent_errors(kept.silver, kept.newest_event_ts()))
    answers = {
        jobs.layer_freshness: D.layer_freshness(kept.bronze, kept.silver, kept.gold, kept.serving, kept.newest_landing()),
        jobs.live_feed: D.live_feed(kept.bronze, kept.newest_landing()),
        jobs.suspected_cause: I.suspected_cause(causes),
        jobs.incident_report: I.incident_report(kept.silver, runs),
    }
    for job, stored in answers.items():
        raw = job(spark, folder)
        assert rows_of(stored, raw.columns) == rows_of(raw), job.__name__


def test_preview_shows_ten_different_silver_rows(spark, sf_small):
    shown = jobs.layer_preview(spark, sf_small).collect()
    assert len(set(shown)) == 10
    assert set(shown) <= set(jobs.silver_layer(spark, sf_small).collect())


def test_copies_are_stored_small(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), prefix="small_copies")
    rows = spark.range(10).select("id", F.lit("a").alias("part"))
    for folder in (store.overwrite("whole", rows), store.replace_partitions("parted", rows, "part", ["a"], False)):
        for file in Path(folder).rglob("*.parquet"):
            assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"


def test_rows_written_as_they_lie_are_not_sorted_by_partition(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "store"), prefix="unsorted")
    rows = spark.range(1000, numPartitions=1).select("id", (F.col("id") % 50).cast("string").alias("part"))
    store.overwrite("parted", rows, "part")
    plans, write = [], DataFrameWriter.parquet

    def explained(writer, *args, **options):
        plans.append(spark.sql(f"EXPLAIN INSERT INTO {store.table_name('parted')} SELECT id, cast(id AS string) FROM range(9)").first()[0])
        return write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explained)
    store.replace_partitions("parted", rows.withColumn("id", -F.col("id")), "part", [str(i) for i in range(50)], False)
    assert "WriteFiles" in plans[0] and "Sort" not in plans[0]
    assert sorted(tuple(r) for r in store.read("parted").collect()) == sorted((-i, str(i % 50)) for i in range(1000))
