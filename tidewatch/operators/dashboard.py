"""Dashboard queries: freshness, live feed, five-minute health and the worst service.

`as_of` replaces the wall clock.  It is a Column, so callers pass a literal
time or a scalar subquery such as the newest event time; it never hides rows
newer than itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import payload as P
from tidewatch.functions import stats as S
from tidewatch.functions.timeutil import seconds_crossed, shift_minutes
from tidewatch.schemas import GOLD_COLUMNS

RECENT_MINUTES = 5


def trailing_window(health: DataFrame, as_of: Column, minutes: int = RECENT_MINUTES,
                    bucket: str = "minute_bucket") -> DataFrame:
    """Buckets that start at or after as_of minus `minutes`; no upper bound.

    The cutoff is not truncated and is compared with the bucket start, so at
    12:05:01 the 12:00 bucket is out.
    """
    return health.where(F.col(bucket) >= shift_minutes(as_of, -minutes))


def recent_health(serving: DataFrame, as_of: Column, minutes: int = RECENT_MINUTES) -> DataFrame:
    """Per service: summed requests and errors, pooled error rate, worst per-minute P95."""
    return (
        trailing_window(serving, as_of, minutes)
        .groupBy("service")
        .agg(F.sum("request_count").alias("requests"), F.sum("error_count").alias("errors"),
             F.max("p95_latency_ms").alias("p95_latency_ms"))
        .select("service", "requests", "errors", S.div0("errors", "requests").alias("error_rate"),
                "p95_latency_ms")
    )


def _worst_first():
    return [F.col("error_rate").desc_nulls_last(), F.col("service").asc_nulls_last()]


def rank_services(recent: DataFrame) -> DataFrame:
    """Services of the recent window, worst pooled error rate first, with distinct ranks.

    The window has no partition key, but its input is one row per service, a
    set bounded by the service catalog rather than by traffic.
    """
    w = Window.orderBy(*_worst_first())
    return recent.select("service", "error_rate", "p95_latency_ms",
                         F.row_number().over(w).cast("int").alias("rank"))


def worst_service(recent: DataFrame) -> DataFrame:
    """The first service by pooled error rate; no threshold, no rows gives no row."""
    return recent.orderBy(*_worst_first()).limit(1)


def status_board(serving: DataFrame, as_of: Column, incidents: DataFrame) -> DataFrame:
    """Every service Serving knows: its recent health, whether it is the worst now, and its incidents."""
    recent = recent_health(serving, as_of)
    worst = worst_service(recent).select(F.col("service").alias("_worst"), F.lit(True).alias("worst"))
    history = incidents.groupBy(F.col("service").alias("_service")).agg(
        F.count(F.lit(1)).alias("incidents"), F.max(F.struct("incident_start", "incident_end")).alias("_last"))
    known = serving.select(F.col("service").alias("_known")).distinct()
    return (known.join(recent, F.col("_known").eqNullSafe(F.col("service")), "left")
            .join(worst, F.col("_known").eqNullSafe(F.col("_worst")), "left")
            .join(history, F.col("_known") == F.col("_service"), "left")
            .select(F.col("_known").alias("service"), "requests", "errors", "error_rate", "p95_latency_ms",
                    F.coalesce("worst", F.lit(False)).alias("worst"), F.coalesce("incidents", F.lit(0)).alias("incidents"),
                    F.col("_last.incident_start").alias("last_incident_start"),
                    F.col("_last.incident_end").alias("last_incident_end")))


def worst_service_summary(worst: DataFrame) -> DataFrame:
    """The dashboard's one-line callout for the worst service.

    The rate is shown as a percentage with one decimal and the P95 in whole
    milliseconds, both rounding halves to even; a missing P95 prints as nan.
    """
    rate = F.format_string("%.1f%%", F.bround(F.col("error_rate") * 100, 1))
    p95 = F.when(F.col("p95_latency_ms").isNull(), F.lit("nan")).otherwise(
        F.format_string("%.0f", F.bround("p95_latency_ms", 0)))
    summary = F.concat(F.lit("Worst service right now: "), F.col("service"), F.lit(" — "), rate,
                       F.lit(" error rate, P95 latency "), p95, F.lit("ms"))
    return worst.select(summary.alias("summary"))


def layer_lag(layer: DataFrame, ts_col: str, as_of: Column) -> DataFrame:
    """Seconds from a layer's newest time to as_of; one row, NULL for an empty layer."""
    return layer.agg(F.max(ts_col).alias("newest")).select(seconds_crossed("newest", as_of).alias("seconds_behind"))


def layer_freshness(bronze: DataFrame, silver: DataFrame, gold: DataFrame, serving: DataFrame,
                    as_of: Column) -> DataFrame:
    """Seconds each layer is behind as_of; an empty layer reads NULL.

    Bronze and Silver are measured by landing time, Gold and Serving by their
    newest minute bucket, so a current Gold can read up to 59 s behind.
    """
    parts = [("Bronze", bronze, "landed_at"), ("Silver", silver, "landed_at"),
             ("Gold", gold, "minute_bucket"), ("Serving", serving, "minute_bucket")]
    rows = [layer_lag(df, col, as_of).select(F.lit(label).alias("layer"), "seconds_behind")
            for label, df, col in parts]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def live_feed(bronze: DataFrame, as_of: Column, n: int = 15) -> DataFrame:
    """The newest raw deliveries, heartbeats and copies included, with their age."""
    v = F.col("raw_payload")
    return (
        bronze.orderBy(F.col("landed_at").desc(), F.col("channel").asc(), F.col("offset_token").desc())
        .limit(n)
        .select(P.field_text(v, "service").alias("service"), P.field_text(v, "level").alias("level"),
                P.whole_number(P.field_text(v, "status_code")).alias("status_code"),
                P.field_text(v, "endpoint").alias("endpoint"),
                seconds_crossed("landed_at", as_of).alias("seconds_ago"))
    )


def latest_health(gold: DataFrame, n: int = 10) -> DataFrame:
    """The newest per-minute health rows."""
    return gold.orderBy(F.col("minute_bucket").desc_nulls_last(), F.col("service").asc_nulls_last())\
        .limit(n).select(*GOLD_COLUMNS)


def layer_preview(layer: DataFrame, n: int = 10) -> DataFrame:
    """Any n rows of a layer, for inspection."""
    return layer.limit(n)


def layer_row_count(bronze: DataFrame, silver: DataFrame, gold: DataFrame, serving: DataFrame) -> DataFrame:
    """Row count of each layer."""
    return _labelled_counts({label: df.agg(F.count(F.lit(1)).alias("row_count")) for label, df in
                             (("Bronze", bronze), ("Silver", silver), ("Gold", gold), ("Serving", serving))})


def row_count_from_gold(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Row count of each layer where only Bronze and Gold are at hand.

    Every Silver row is one request of one Gold row, and Serving is a copy of Gold.
    """
    rows = gold.agg(F.count(F.lit(1)).alias("row_count"))
    requests = gold.agg(F.coalesce(F.sum("request_count"), F.lit(0)).alias("row_count"))
    return _labelled_counts({"Bronze": bronze.agg(F.count(F.lit(1)).alias("row_count")), "Silver": requests,
                             "Gold": rows, "Serving": rows})


def _labelled_counts(counts: dict[str, DataFrame]) -> DataFrame:
    rows = [count.select(F.lit(label).alias("layer"), "row_count") for label, count in counts.items()]
    return reduce(DataFrame.unionByName, rows)


def silent_services(serving: DataFrame, catalog: DataFrame, as_of: Column,
                    minutes: int = RECENT_MINUTES) -> DataFrame:
    """Active catalog services without a Serving row in the recent window.

    Serving is first reduced to one row per service, so the join with the
    catalog (a fixed-size dimension) is small on both sides.
    """
    active = catalog.where(F.col("retired_at").isNull() | (F.col("retired_at") > as_of))
    seen = (serving.where(F.col("service").isNotNull())
            .groupBy("service")
            .agg(F.max("minute_bucket").alias("last_seen_bucket"),
                 F.max((F.col("minute_bucket") >= shift_minutes(as_of, -minutes)).cast("int"))
                 .alias("_recent")))
    return (
        active.join(seen, "service", "left")
        .where(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
        .select("service", "team", "tier", "last_seen_bucket")
    )
