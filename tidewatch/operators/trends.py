"""Trend views over Gold: rolling windows, worst-service replay, gap filling,
late-data drift and range backfills.

Sliding windows are computed by sending each Gold row to every window end it
belongs to (a fixed, small fan-out) and aggregating on (service, end): a
distributed hash aggregate with map-side combining, with no per-service
ordered window that would pull a busy service's history into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import stats as S
from tidewatch.schemas import GOLD_COLUMNS


def _one_minute() -> Column:
    return F.expr("INTERVAL 1 MINUTE")


def _fan_out(gold: DataFrame, span_minutes: int) -> DataFrame:
    """Each keyed Gold row once per window end m with bucket <= m <= bucket + span."""
    ends = F.sequence(F.col("minute_bucket"), F.timestamp_add("MINUTE", F.lit(span_minutes), F.col("minute_bucket")),
                      _one_minute())
    return (gold.where(F.col("minute_bucket").isNotNull())
            .select("service", F.explode(ends).alias("window_end"), "request_count", "error_count", "p95_latency_ms"))


def _window_health(rows: DataFrame, keys: list[str]) -> DataFrame:
    return (rows.groupBy(*keys)
            .agg(F.sum("request_count").alias("requests"), F.sum("error_count").alias("errors"),
                 F.max("p95_latency_ms").alias("p95_latency_ms"))
            .select(*keys, "requests", "errors", S.div0("errors", "requests").alias("error_rate"), "p95_latency_ms"))


def rolling_health(gold: DataFrame, minutes: int = 5) -> DataFrame:
    """For each keyed Gold row, its service's health over the `minutes` ending there."""
    keyed = gold.where(F.col("service").isNotNull() & F.col("minute_bucket").isNotNull())
    rows = _fan_out(keyed, minutes - 1)
    anchors = keyed.select("service", F.col("minute_bucket").alias("window_end"))
    return (_window_health(rows.join(anchors, ["service", "window_end"], "left_semi"), ["service", "window_end"])
            .withColumnRenamed("window_end", "minute_bucket"))


def worst_service_history(gold: DataFrame, minutes: int = 5) -> DataFrame:
    """For each minute of Gold, the worst service over that minute and the `minutes` before it."""
    anchors = gold.where(F.col("minute_bucket").isNotNull()).select(
        F.col("minute_bucket").alias("window_end")).distinct()
    rows = _fan_out(gold, minutes).join(anchors, "window_end", "left_semi")
    per_service = _window_health(rows, ["window_end", "service"])
    w = Window.partitionBy("window_end").orderBy(F.col("error_rate").desc_nulls_last(), F.col("service").asc_nulls_last())
    return (per_service.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select(F.col("window_end").alias("minute_bucket"), "service", "requests", "errors", "error_rate",
                    "p95_latency_ms"))


def gap_filled(gold: DataFrame, minutes: int = 60) -> DataFrame:
    """Gold for the last `minutes` minutes with a row for every active service and minute.

    The grid is generated per service (one sequence of minutes each), then
    left-joined to Gold; missing minutes read zero requests and errors.
    """
    newest = gold.agg(F.max("minute_bucket")).scalar()
    first = F.timestamp_add("MINUTE", F.lit(-(minutes - 1)), newest)
    recent = gold.where(F.col("service").isNotNull() & (F.col("minute_bucket") >= first))
    grid = recent.select("service").distinct().select(
        "service", F.explode(F.sequence(first, newest, _one_minute())).alias("minute_bucket"))
    return (grid.join(recent, ["service", "minute_bucket"], "left")
            .select("service", "minute_bucket",
                    F.coalesce("request_count", F.lit(0)).cast("long").alias("request_count"),
                    F.coalesce("error_count", F.lit(0)).cast("long").alias("error_count"),
                    F.coalesce("error_rate", F.lit(0.0)).alias("error_rate"), "p95_latency_ms",
                    F.col("request_count").isNull().alias("filled")))


def changed_buckets(versions: DataFrame) -> DataFrame:
    """Gold keys whose row differs between two versions: added, removed or changed.

    `versions` holds the Gold rows of both, with `version` either `before` or
    `after`.  Grouping brings a key's two rows together, NULL keys included.
    """
    row = F.struct(*GOLD_COLUMNS[2:])
    keyed = versions.groupBy("service", "minute_bucket").agg(
        *[F.max(F.when(F.col("version") == v, row)).alias(v) for v in ("before", "after")])
    change = (F.when(F.col("before").isNull(), F.lit("added")).when(F.col("after").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    return keyed.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "service", "minute_bucket", change.alias("change"), F.col("before.request_count").alias("request_count_before"),
        F.col("after.request_count").alias("request_count_after"))


# Exact selection narrows the value range by this many bits per pass.
_SELECT_BITS = 16


def kth_smallest_micros(values: DataFrame, k: int) -> int | None:
    """The k-th smallest (0-based) of a column of longs, exactly, as a Python int.

    Radix selection: each pass counts rows per bucket of the current range
    (a distributed aggregate returning at most 2^16 rows), keeps the bucket
    holding position k and narrows the range to it.  Four passes resolve any
    64-bit range to a single value.  No task ever holds more than one pass's
    bucket counts, however many rows share a minute or a second.
    """
    v = F.col("v")
    lo = values.agg(F.min(v)).first()[0]
    if lo is None:
        return None
    for shift in (48, 32, 16, 0):
        rel = v - F.lit(lo)
        in_range = rel >= 0
        if shift < 48:
            in_range = in_range & (F.shiftright(rel, shift + _SELECT_BITS) == 0)
        counts = (values.where(in_range).groupBy(F.shiftright(rel, shift).alias("b"))
                  .agg(F.count(F.lit(1)).alias("n")))
        running = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
        hit = (counts.withColumn("_through", F.sum("n").over(running))
               .where((F.col("_through") - F.col("n") <= k) & (F.lit(k) < F.col("_through")))
               .select("b", (F.col("_through") - F.col("n")).alias("_before")).first())
        if hit is None:
            return None
        lo, k = lo + (hit["b"] << shift), k - hit["_before"]
    return lo


def lower_median(df: DataFrame, col: str) -> Column:
    """Exact lower median (position floor((n-1)/2) ascending) of a timestamp column, as a literal."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    values = df.select(F.timestamp_diff("MICROSECOND", epoch, F.col(col)).alias("v")).where(F.col("v").isNotNull())
    n = values.count()
    if n == 0:
        return F.lit(None).cast("timestamp_ntz")
    micros = kth_smallest_micros(values, (n - 1) // 2)
    return F.timestamp_add("MICROSECOND", F.lit(micros), epoch)
