"""Per-service baselines learned from Gold history, and minutes that depart from them.

Latency: the baseline is the median of the service's per-minute P95 with the
median absolute deviation (MAD) as a robust spread.  A minute's latency
score is how many scaled MADs its P95 lies above the median; it is
anomalous when the score passes the threshold and the P95 is also at least
twice the baseline, so small jitter around a tight baseline is not flagged.

Errors: the baseline is the service's pooled error rate over its history.
A minute's error score is the surprise of seeing its errors if that rate
held: n * KL(observed rate || baseline rate), the exponent of the Chernoff
bound on the binomial tail, in nats.  One error in five requests of a
service failing 1% of the time scores about 2; a fault failing 85% of twenty
requests scores about 70.  This stays meaningful when the typical minute has
no errors at all, where a MAD would be zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scale that turns a MAD into a standard-deviation estimate for normal data.
MAD_TO_SIGMA = 1.4826
LATENCY_SCORE_THRESHOLD = 3.5
LATENCY_MIN_RATIO = 2.0
# Surprise (nats) above which an error count is flagged: a tail probability below about 1e-4.
ERROR_SURPRISE_THRESHOLD = 9.2
# Floor for baseline error rates, so a service that never failed still has a finite surprise.
MIN_BASELINE_ERROR_RATE = 0.001


def _median(col: str) -> Column:
    return F.percentile(F.col(col), F.lit(0.5))


def service_baselines(gold: DataFrame) -> DataFrame:
    """Median and MAD of per-minute P95, and the pooled error rate, per service (exact).

    Gold holds one row per service and minute, so each service's group is
    bounded by the minutes of its history; percentile partials merge across
    partitions.
    """
    keyed = gold.where(F.col("service").isNotNull() & F.col("minute_bucket").isNotNull())
    base = keyed.groupBy("service").agg(
        _median("p95_latency_ms").alias("baseline_p95_ms"),
        (F.sum("error_count") / F.sum("request_count")).alias("baseline_error_rate"),
        F.count(F.lit(1)).alias("history_minutes"))
    spread = (keyed.join(base.select("service", "baseline_p95_ms"), "service")
              .select("service", F.abs(F.col("p95_latency_ms") - F.col("baseline_p95_ms")).alias("_dev"))
              .groupBy("service").agg(_median("_dev").alias("p95_mad_ms")))
    return base.join(spread, "service")


def _xlogy(x: Column, ratio: Column) -> Column:
    """x * ln(ratio), taken as 0 when x is 0."""
    return F.when(x <= 0, F.lit(0.0)).otherwise(x * F.log(ratio))


def error_surprise(errors: Column, requests: Column, baseline: Column) -> Column:
    """n * KL(k/n || p) when the observed rate k/n exceeds p, else 0 (nats)."""
    p = F.greatest(baseline, F.lit(MIN_BASELINE_ERROR_RATE))
    q = errors / requests
    kl = _xlogy(q, q / p) + _xlogy(1 - q, (1 - q) / (1 - p))
    return F.when((requests > 0) & (q > p) & (p < 1), requests * kl).otherwise(F.lit(0.0))


def latency_baseline_anomalies(gold: DataFrame) -> DataFrame:
    """Every keyed Gold minute scored against its service's baseline, with a flag."""
    base = service_baselines(gold)
    keyed = gold.where(F.col("service").isNotNull() & F.col("minute_bucket").isNotNull())
    spread = F.greatest(F.col("p95_mad_ms") * MAD_TO_SIGMA, F.lit(1e-9))
    lat_score = (F.col("p95_latency_ms") - F.col("baseline_p95_ms")) / spread
    err_score = error_surprise(F.col("error_count"), F.col("request_count"), F.col("baseline_error_rate"))
    lat_bad = (lat_score >= LATENCY_SCORE_THRESHOLD) & (
        F.col("p95_latency_ms") >= LATENCY_MIN_RATIO * F.col("baseline_p95_ms"))
    err_bad = err_score >= ERROR_SURPRISE_THRESHOLD
    return (keyed.join(base, "service")
            .select("service", "minute_bucket", "request_count", "error_rate", "p95_latency_ms",
                    "baseline_p95_ms", "baseline_error_rate",
                    F.round(lat_score, 3).alias("latency_score"), F.round(err_score, 3).alias("error_score"),
                    (F.coalesce(lat_bad, F.lit(False)) | F.coalesce(err_bad, F.lit(False))).alias("anomalous")))
