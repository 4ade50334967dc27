"""Approximate aggregates for windows too large to answer exactly at dashboard speed.

Each uses a mergeable sketch that Spark combines partially per input
partition before the shuffle: a quantile summary for P95, HyperLogLog++ for
distinct traces, and 64-bit message fingerprints for heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile-summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Heavy hitters: report messages holding at least this share of all errors.
HEAVY_SHARE = 0.0075


def approx_p95(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per service: exact event count and an approximate P95 that is an actual latency."""
    return events.groupBy("service").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("latency_ms", 0.95, accuracy).alias("p95_estimate"))


def approx_distinct_traces(silver: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return silver.groupBy("service").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("trace_id", rsd).cast("double").alias("distinct_traces_estimate"))


def heavy_error_messages(errors: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Messages holding at least `share` of all error rows.

    Rows are grouped on a 64-bit fingerprint of the message rather than the
    text itself, so multi-kilobyte stack traces never travel as shuffle keys;
    one representative text rides along per group.
    """
    total = errors.agg(F.count(F.lit(1))).scalar()
    return (errors.where(F.col("message").isNotNull())
            .groupBy(F.xxhash64("message").alias("_fp"))
            .agg(F.count(F.lit(1)).alias("errors_estimate"), F.min("message").alias("message"))
            .where(F.col("errors_estimate") >= F.lit(share) * total)
            .select("message", "errors_estimate"))
