"""Health aggregates over Silver: Gold and its variants by other keys and grains.

All of them are one hash aggregate: Spark computes partial counts and partial
percentile maps per input partition, shuffles those on the grouping keys, and
merges them, so a busy service never moves its raw rows through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import stats as S
from tidewatch.functions.timeutil import floor_to, minute_bucket


def flag_errors(events: DataFrame, min_status: int = S.ERROR_STATUS) -> DataFrame:
    """Mark each request as an error (status at least `min_status`); level plays no part."""
    return events.withColumn("is_error", F.coalesce(S.is_error("status_code", min_status), F.lit(False)))


def health_by(events: DataFrame, keys: Sequence[str], requests: str = "request_count",
              errors: str = "error_count", newest: Sequence[str] = ()) -> DataFrame:
    """requests, errors, error rate and exact P95 latency per group of `keys`.

    For each column in `newest`, its greatest value in the group follows as `newest_<column>`.

    NULL keys form groups of their own; a group without events has no row.
    """
    return (
        events.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(requests), S.error_count().alias(errors),
             S.p95().alias("p95_latency_ms"), *[F.max(c).alias(f"newest_{c}") for c in newest])
        .select(*keys, requests, errors, S.div0(errors, requests).alias("error_rate"), "p95_latency_ms",
                *[f"newest_{c}" for c in newest])
    )


def service_health(silver: DataFrame, newest: Sequence[str] = ()) -> DataFrame:
    """Gold: one row per (service, event-time minute) holding at least one event."""
    return health_by(silver.withColumn("minute_bucket", minute_bucket("event_ts")),
                     ["service", "minute_bucket"], newest=newest)


def endpoint_health(silver: DataFrame) -> DataFrame:
    """Health per service, endpoint and minute."""
    return health_by(silver.withColumn("minute_bucket", minute_bucket("event_ts")),
                     ["service", "endpoint", "minute_bucket"])


def hourly_health(silver: DataFrame) -> DataFrame:
    """Health per service and hour; the P95 is over the hour's own latencies."""
    return health_by(silver.withColumn("hour_bucket", floor_to("hour", "event_ts")),
                     ["service", "hour_bucket"])


def daily_summary(silver: DataFrame) -> DataFrame:
    """Per service and day: traffic, errors, pooled rate, exact P50/P95/P99, breadth."""
    return (
        silver.withColumn("day", F.to_date("event_ts"))
        .groupBy("service", "day")
        .agg(F.count(F.lit(1)).alias("requests"), S.error_count().alias("errors"),
             S.exact_percentile("latency_ms", 0.50).alias("p50_latency_ms"),
             S.exact_percentile("latency_ms", 0.95).alias("p95_latency_ms"),
             S.exact_percentile("latency_ms", 0.99).alias("p99_latency_ms"),
             F.count_distinct("endpoint").alias("endpoints"),
             F.count_distinct("region").alias("regions"))
        .select("service", "day", "requests", "errors", S.div0("errors", "requests").alias("error_rate"),
                "p50_latency_ms", "p95_latency_ms", "p99_latency_ms", "endpoints", "regions")
    )


def latency_counts(silver: DataFrame) -> DataFrame:
    """Requests and errors per service, minute and latency: all that exact percentiles of any span need."""
    return (silver.groupBy("service", minute_bucket("event_ts").alias("minute_bucket"), "latency_ms")
            .agg(F.count(F.lit(1)).alias("requests"), S.error_count().alias("errors")))


def health_from_counts(counts: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = (95,)) -> DataFrame:
    """requests, errors, error rate and exact latency percentiles per group, from `latency_counts` rows alone."""
    return (
        counts.groupBy(*keys)
        .agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"),
             *[S.exact_percentile("latency_ms", p / 100, "requests").alias(f"p{p}_latency_ms") for p in percentiles])
        .select(*keys, "requests", "errors", S.div0("errors", "requests").alias("error_rate"),
                *[f"p{p}_latency_ms" for p in percentiles])
    )


def status_code_breakdown(silver: DataFrame) -> DataFrame:
    """How each service's requests split across status codes."""
    per_code = silver.groupBy("service", "status_code").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("service")
    return per_code.select("service", "status_code", "events",
                           (F.col("events") / F.sum("events").over(w)).alias("share"))


def latency_profile(silver: DataFrame) -> DataFrame:
    """Per service: exact P50, P90, P95, P99 and maximum latency."""
    return silver.groupBy("service").agg(
        F.count(F.lit(1)).alias("events"),
        S.exact_percentile("latency_ms", 0.50).alias("p50_latency_ms"),
        S.exact_percentile("latency_ms", 0.90).alias("p90_latency_ms"),
        S.exact_percentile("latency_ms", 0.95).alias("p95_latency_ms"),
        S.exact_percentile("latency_ms", 0.99).alias("p99_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )


# Lower bounds of the latency bands, in milliseconds; the last band is open.
LATENCY_BANDS_MS = (0, 50, 100, 250, 500, 1000, 2500)


def latency_band(latency: str = "latency_ms", bounds: Sequence[int] = LATENCY_BANDS_MS):
    """The greatest band bound not above the latency; -1 below zero, NULL for NULL."""
    col = F.col(latency)
    expr = F.when(col.isNull(), F.lit(None).cast("long")).when(col < bounds[0], F.lit(-1))
    for lo in reversed(bounds):
        expr = expr.when(col >= lo, F.lit(lo))
    return expr.cast("long")


def latency_histogram(silver: DataFrame) -> DataFrame:
    """Per service, request counts in fixed latency bands."""
    return (silver.withColumn("band_lower_ms", latency_band())
            .groupBy("service", "band_lower_ms").agg(F.count(F.lit(1)).alias("events")))

