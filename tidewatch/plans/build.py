"""Batch jobs that write the layers: load Bronze, build Silver, Gold and Serving,
backfill a range of Gold, and quarantine rejected deliveries.

Silver and Gold are partitioned by event time (`time_part`: the UTC hour as
text by default, or the minute; events without a time on their own), so a
late event or a backfill rewrites only the partitions it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch import schemas
from tidewatch.functions.timeutil import minute_bucket
from tidewatch.operators import contract, dashboard, health, incidents
from tidewatch.operators import silver as silver_ops
from tidewatch.plans.layers import StoredLayers
from tidewatch.sources import bronze as bronze_src
from tidewatch.sources.channel import read_log_records
from tidewatch.sources.tables import TIME_PART, TableStore

PARTITION = TIME_PART


def _with_part(store: TableStore, df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn(PARTITION, store.time_part(ts))


SILVER_STORED = T.StructType(schemas.SILVER.fields + [T.StructField(PARTITION, T.StringType())])
GOLD_STORED = T.StructType(schemas.GOLD.fields + [T.StructField(PARTITION, T.StringType())])


def _ntz(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def load_bronze(store: TableStore, records: DataFrame) -> dict:
    """Append the landable deliveries to Bronze; returns records and rejected counts.

    The counts are observed during the write itself, in the same pass.  The
    load log keeps them with the newest landing time, rejected ones included.
    """
    obs = Observation("bronze_load")
    store.append("bronze", bronze_src.land(records, obs))
    counts = obs.get
    log = records.agg(F.lit(counts["records"]).cast("long").alias("records"),
                      F.lit(counts["rejected"]).cast("long").alias("rejected"),
                      F.max("landed_at").alias("newest_landed_at"), F.localtimestamp().alias("loaded_at"))
    log.write.mode("append").parquet(store.path("load_log"))
    return counts


def write_silver(store: TableStore, bronze: DataFrame) -> None:
    store.overwrite("silver", _with_part(store, silver_ops.silver_events(bronze), "event_ts"), PARTITION)


def write_gold(store: TableStore, silver: DataFrame) -> None:
    store.overwrite("gold", _with_part(store, health.service_health(silver), "minute_bucket"), PARTITION)


def read_silver(store: TableStore) -> DataFrame:
    return store.read("silver").select(*schemas.SILVER_COLUMNS)


def read_gold(store: TableStore) -> DataFrame:
    return store.read("gold").select(*schemas.GOLD_COLUMNS)


def read_serving(store: TableStore) -> DataFrame:
    return store.read("serving").select(*schemas.GOLD_COLUMNS)


def enforce_event_schema(store: TableStore) -> DataFrame:
    """Part stored Bronze into `conforming` events and `mismatched` ones, which are returned with what is wrong.

    One write makes both, so every Bronze row is in exactly one of them.
    """
    checked = contract.with_mismatches(store.read("bronze"))
    outcome = F.when(F.size("mismatches") > 0, F.lit("mismatched")).otherwise(F.lit("conforming"))
    store.overwrite("checked_events", checked.withColumn("outcome", outcome), "outcome")
    return read_checked(store, "mismatched")


def read_checked(store: TableStore, outcome: str) -> DataFrame:
    """The `conforming` or the `mismatched` events, each stored apart from the others."""
    return store.read("checked_events", [outcome]).drop("outcome")


def build_all(store: TableStore, records: DataFrame) -> DataFrame:
    """Bronze, Silver, Gold and Serving from all deliveries; returns Serving.

    Each derived layer is rebuilt from the stored layer below it, so a rerun
    on the same input (which appends the same Bronze rows again) yields the
    same Silver, Gold and Serving.
    """
    load_bronze(store, records)
    write_silver(store, store.read("bronze"))
    write_gold(store, read_silver(store))
    store.publish_serving(read_gold(store))
    return read_serving(store)


def backfill_gold(store: TableStore, start, end) -> DataFrame:
    """Recompute Gold for minutes in [start, end) from Bronze and replace exactly that range.

    Minutes of the range that no longer have events lose their row; rows
    outside the range, including those in the same hour partitions, are kept.
    Only events with a copy in the range are deduplicated, and only the
    range's partitions are read and published again.  Returns the new in-range rows.
    """
    in_range = lambda minute: (minute >= _ntz(start)) & (minute < _ntz(end))
    events = silver_ops.latest_among(silver_ops.typed_requests(store.read("bronze")),
                                     lambda copies: copies.where(in_range(minute_bucket("event_ts"))))
    touched = _parts_between(store, start, end)
    kept = store.read("gold", touched).where(~in_range(F.col("minute_bucket")))
    store.replace_partitions("gold", kept.unionByName(_with_part(store, health.service_health(events), "minute_bucket")),
                             PARTITION, touched)
    store.publish_serving(store.read("gold", touched), touched)
    return store.read("gold", touched).select(*schemas.GOLD_COLUMNS).where(in_range(F.col("minute_bucket")))


def _parts_between(store: TableStore, start: dt.datetime, end: dt.datetime) -> list[str]:
    """Labels of the partitions that hold minutes from `start` to `end`."""
    first = start.replace(second=0, microsecond=0)
    minutes = store.spark.range(1).select(
        F.explode(F.sequence(_ntz(first), _ntz(end), F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    return [r[0] for r in minutes.select(store.time_part("minute")).distinct().collect()]


# ---------------------------------------------------------------- jobs over an input folder

def bronze_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Land every delivery into a new, empty Bronze table and return it."""
    store = TableStore.for_input(spark, folder, fresh=True)
    load_bronze(store, read_log_records(spark, folder))
    return store.read("bronze")


def schema_contract_enforcement(spark: SparkSession, folder: str) -> DataFrame:
    """Land every delivery, then set aside the events that don't keep to the declared schema."""
    store = TableStore.for_input(spark, folder, fresh=True)
    load_bronze(store, read_log_records(spark, folder))
    return enforce_event_schema(store)


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize Silver from the deliveries and return the stored table."""
    store = TableStore.for_input(spark, folder)
    write_silver(store, bronze_src.land(read_log_records(spark, folder)))
    return read_silver(store)


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize Silver and Gold and return the stored Gold."""
    store = TableStore.for_input(spark, folder)
    write_silver(store, bronze_src.land(read_log_records(spark, folder)))
    write_gold(store, read_silver(store))
    return read_gold(store)


def serving_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish Gold as a new Serving version and return what readers now see."""
    store = TableStore.for_input(spark, folder)
    gold = health.service_health(silver_ops.silver_events(bronze_src.land(read_log_records(spark, folder))))
    store.publish_serving(gold)
    return read_serving(store)


def medallion_batch_build(spark: SparkSession, folder: str) -> DataFrame:
    """All four layers from the input folder, into a new store for this run; returns Serving.

    Each run starts from an empty Bronze, so loading the same input again
    does not grow it; `build_all` on an existing store appends instead and
    leaves the derived layers unchanged.
    """
    return build_all(TableStore.for_input(spark, folder, fresh=True), read_log_records(spark, folder))


def stored_status_board(spark: SparkSession, folder: str) -> DataFrame:
    """Build the layers, then show each service's recent health and incidents from the stored tables alone."""
    store = TableStore.for_input(spark, folder, fresh=True)
    build_all(store, read_log_records(spark, folder))
    layers = StoredLayers(store)
    return dashboard.status_board(layers.serving, layers.newest_event_ts(),
                                  incidents.incident_windows(incidents.degraded_minutes(layers.gold)))


def gold_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the layers, then backfill the hour ending 30 minutes before the newest event."""
    store = TableStore.for_input(spark, folder, fresh=True)
    build_all(store, read_log_records(spark, folder))
    newest = read_silver(store).agg(F.max("event_ts")).first()[0]
    if newest is None:
        return read_gold(store).limit(0)
    end = newest - dt.timedelta(minutes=30)
    start = newest - dt.timedelta(minutes=60)
    return backfill_gold(store, start, end)


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write refused deliveries, with the reason, to the quarantine table and return it."""
    store = TableStore.for_input(spark, folder)
    store.overwrite("rejected", bronze_src.rejected(read_log_records(spark, folder)))
    return store.read("rejected")
