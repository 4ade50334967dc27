"""Ingest and data-quality audits over channel deliveries, Bronze and Silver.

Per-channel questions are answered with two-level aggregates (first by
channel and offset or event id, then by channel), and offsets are ordered
only within fixed-size blocks, so a channel carrying a third of all
deliveries never funnels its rows through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import payload as P
from tidewatch.functions.timeutil import exact_seconds, minute_bucket, seconds_crossed
from tidewatch.schemas import SILVER_COLUMNS
from tidewatch.sources import bronze as bronze_src

LATE_AFTER_SECONDS = 60
SKEW_LIMIT_SECONDS = 86_400


# ---------------------------------------------------------------- channel progress

def channel_progress(flagged: DataFrame) -> DataFrame:
    """Per channel of `with_parsed` output: deliveries, rejected, the highest landed offset and the newest landing."""
    return (flagged.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(~F.col("landable")).alias("rejected"),
                 F.max(F.when(F.col("landable"), F.col("offset_token"))).alias("last_offset"),
                 F.max("landed_at").alias("newest_landed_at")))


def ingest_progress(records: DataFrame) -> DataFrame:
    """Per channel: deliveries, rejected, landed and the highest landed offset."""
    return summarize_progress(channel_progress(bronze_src.with_parsed(records)))


def summarize_progress(partials: DataFrame) -> DataFrame:
    """Combine per-channel progress rows (for example one per micro-batch) into the report."""
    return (partials.groupBy("channel")
            .agg(F.sum("records").alias("records"), F.sum("rejected").alias("rejected"),
                 F.max("last_offset").alias("last_offset"))
            .select("channel", F.col("records").cast("long").alias("records"),
                    F.col("rejected").cast("long").alias("rejected"),
                    (F.col("records") - F.col("rejected")).cast("long").alias("landed"), "last_offset"))


def ingest_lag_history(records: DataFrame, target_seconds: int = LATE_AFTER_SECONDS, p: float = 0.95) -> DataFrame:
    """Per landing minute: deliveries, rejected ones, how many events lag behind the target, and the P95 lag.

    Lag is landing time minus event time, negative for a sender whose clock is
    ahead.  A busy minute can hold more different lags than fit one task, so
    its percentile is found in two steps: counts per whole second of lag name
    the seconds that hold it, and only those, at most a million different
    lags each, are looked at by microsecond.
    """
    flagged = bronze_src.with_parsed(records)
    lag = F.timestamp_diff("MICROSECOND", P.event_time(F.col("parsed")), F.col("landed_at"))
    lags = (flagged.select(minute_bucket("landed_at").alias("landed_minute"), "landable",
                           F.when(F.col("landable"), lag).alias("lag"))
            .groupBy("landed_minute", "landable", "lag").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("second", F.floor(F.col("lag") / 1_000_000)).checkpoint())
    totals = lags.groupBy("landed_minute").agg(
        F.sum("n").alias("deliveries"), F.sum(F.when(F.col("landable"), 0).otherwise(F.col("n"))).alias("rejected"),
        F.sum(F.when(F.col("lag") > target_seconds * 1_000_000, F.col("n")).otherwise(0)).alias("over_target"))

    in_minute = Window.partitionBy("landed_minute")
    position = (F.sum("n").over(in_minute) - 1) * F.lit(p)
    timed = lags.where(F.col("lag").isNotNull())
    holding = (timed.groupBy("landed_minute", "second").agg(F.sum("n").alias("n"))
               .select("landed_minute", "second", position.alias("position"), "n",
                       F.sum("n").over(in_minute.orderBy("second")).alias("through"))
               .withColumn("before", F.col("through") - F.col("n"))
               .where((F.col("before") <= F.ceil("position")) & (F.floor("position") < F.col("through")))
               .select("landed_minute", "second", "position", "before"))
    through = F.col("before") + F.sum("n").over(Window.partitionBy("landed_minute", "second").orderBy("lag"))
    ranked = timed.join(holding, ["landed_minute", "second"]).withColumn("through", through)
    low, high = (F.min(F.when(F.col("through") > at("position"), F.col("lag"))) for at in (F.floor, F.ceil))
    share = F.first("position") - F.floor(F.first("position"))
    p95 = ranked.groupBy("landed_minute").agg(((low + (high - low) * share) / 1_000_000).alias("p95_lag_seconds"))
    return (totals.join(p95, totals["landed_minute"].eqNullSafe(p95["landed_minute"]), "left")
            .select(totals["landed_minute"], "deliveries", "rejected", "over_target", "p95_lag_seconds"))


def _distinct_offsets(records: DataFrame) -> DataFrame:
    return records.select("channel", "offset_token").where(F.col("offset_token").isNotNull()).distinct()


# Offsets are ordered within blocks of this many consecutive values, so no
# ordered window ever holds more than one block of one channel.
OFFSET_BLOCK = 1 << 20


def _with_previous(offsets: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Each distinct offset with the previous present offset of its channel.

    Within a block the previous offset is a windowed lag; the first offset of
    a block takes the greatest offset of the nearest earlier non-empty block,
    found over the per-block maxima (one row per block, not per delivery).
    """
    blocked = offsets.withColumn("_block", F.floor(F.col("offset_token") / block))
    in_block = Window.partitionBy("channel", "_block").orderBy("offset_token")
    maxima = blocked.groupBy("channel", "_block").agg(F.max("offset_token").alias("_block_max"))
    by_block = Window.partitionBy("channel").orderBy("_block")
    carried = maxima.select("channel", "_block", F.lag("_block_max").over(by_block).alias("_carried"))
    return (blocked.withColumn("_prev", F.lag("offset_token").over(in_block))
            .join(carried, ["channel", "_block"])
            .select("channel", "offset_token", F.coalesce("_prev", "_carried").alias("previous")))


def offset_gaps(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Maximal runs of missing offsets strictly inside each channel's range.

    A gap lies between each present offset and the previous present one
    whenever they are more than one apart.
    """
    return (_with_previous(_distinct_offsets(records), block)
            .where(F.col("offset_token") - F.col("previous") > 1)
            .select("channel", (F.col("previous") + 1).alias("gap_start"),
                    (F.col("offset_token") - 1).alias("gap_end"),
                    (F.col("offset_token") - F.col("previous") - 1).alias("missing")))


def resume_offsets(records: DataFrame) -> DataFrame:
    """Per channel: first offset, end of the contiguous prefix, max and distinct offsets."""
    offsets = _distinct_offsets(records)
    first_gap = offset_gaps(records).groupBy("channel").agg(F.min("gap_start").alias("_first_gap"))
    stats = offsets.groupBy("channel").agg(F.min("offset_token").alias("first_offset"),
                                           F.max("offset_token").alias("max_offset"),
                                           F.count(F.lit(1)).alias("distinct_offsets"))
    channels = records.select("channel").distinct()
    return (channels.join(stats, "channel", "left").join(first_gap, "channel", "left")
            .select("channel", "first_offset",
                    F.coalesce(F.col("_first_gap") - 1, F.col("max_offset")).alias("contiguous_through"),
                    "max_offset", "distinct_offsets"))


def channel_reconciliation(status: DataFrame, records: DataFrame) -> DataFrame:
    """What each channel reports having sent, rejected and committed against what landed."""
    latest = (status.groupBy("channel")
              .agg(F.max(F.struct("sent", "polled_at", "append_errors", "committed_offset_token")).alias("_p"))
              .select("channel", F.col("_p.sent").alias("reported_sent"),
                      F.col("_p.append_errors").alias("reported_errors"),
                      P.whole_number(F.col("_p.committed_offset_token")).alias("committed_offset")))
    offsets = _distinct_offsets(records)
    landed = (offsets.join(latest.select("channel", "reported_sent"), "channel")
              .where(F.col("offset_token") <= F.col("reported_sent"))
              .groupBy("channel").agg(F.count(F.lit(1)).alias("_landed")))
    seen = records.select("channel").distinct().withColumn("_in_records", F.lit(True))
    return (latest.join(seen, "channel", "full").join(landed, "channel", "left")
            .select("channel", "reported_sent", "reported_errors", "committed_offset",
                    F.when(F.col("_in_records") & F.col("reported_sent").isNotNull(),
                           F.coalesce("_landed", F.lit(0)).cast("long")).alias("landed_offsets"))
            .withColumn("unaccounted", F.col("reported_sent") - F.col("reported_errors") - F.col("landed_offsets")))


def ingest_rate_per_minute(records: DataFrame) -> DataFrame:
    return (records.withColumn("landed_minute", minute_bucket("landed_at"))
            .groupBy("channel", "landed_minute")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("offset_token").alias("distinct_offsets")))


# ---------------------------------------------------------------- payload shape

def payload_key_drift(bronze: DataFrame) -> DataFrame:
    """How often each expected key is absent or null, and which other keys appear.

    Expected keys are counted in one pass of conditional counts; other keys
    are exploded from each object only after the expected ones are filtered
    out, so the exploded rows are as many as the unexpected keys seen.
    """
    v = F.col("raw_payload")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for key in P.EXPECTED_KEYS:
        aggs.append(F.count_if(P.has_key(v, key)).alias(f"{key}__with"))
        aggs.append(F.count_if(P.has_key(v, key) & P.is_json_null(v, key)).alias(f"{key}__null"))
    wide = bronze.agg(*aggs)
    expected = wide.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("key_name"), F.lit(True).alias("expected"),
                 F.col(f"{k}__with").alias("rows_with_key"), F.col(f"{k}__null").alias("rows_null"),
                 (F.col("_rows") - F.col(f"{k}__with")).alias("rows_absent"))
        for k in P.EXPECTED_KEYS])).alias("r")).select("r.*")

    known = F.array(*[F.lit(k) for k in P.EXPECTED_KEYS])
    as_map = F.try_variant_get(v, "$", "map<string,variant>")
    extra = F.map_filter(as_map, lambda k, _: ~F.array_contains(known, k))
    unexpected = (bronze.select(F.explode(extra).alias("key_name", "value"))
                  .groupBy("key_name")
                  .agg(F.count(F.lit(1)).alias("rows_with_key"),
                       F.count_if(F.is_variant_null("value")).alias("rows_null")))
    total = bronze.agg(F.count(F.lit(1))).scalar()
    unexpected = unexpected.select("key_name", F.lit(False).alias("expected"), "rows_with_key", "rows_null",
                                   (total - F.col("rows_with_key")).alias("rows_absent"))
    return expected.unionByName(unexpected)


def payload_quality(bronze: DataFrame) -> DataFrame:
    """Per typed field: values absent, uncastable, converted from text, or rounded."""
    v = F.col("raw_payload")

    def field_row(key: str, typed: Column, numeric: bool) -> Column:
        text = P.field_text(v, key)
        present = text.isNotNull()
        rounded = F.count_if(present & typed.isNotNull() & P.has_fraction(text)) if numeric else F.lit(0).cast("long")
        return F.struct(
            F.lit(key).alias("field"),
            F.count_if(~present).alias("absent"),
            F.count_if(present & typed.isNull()).alias("uncastable"),
            F.count_if(present & typed.isNotNull() & P.is_json_string(v, key)).alias("from_text"),
            rounded.alias("rounded"))

    ts = P.event_time(v)
    sc = P.whole_number(P.field_text(v, "status_code"))
    lat = P.whole_number(P.field_text(v, "latency_ms"))
    return (bronze.agg(F.array(field_row("event_ts", ts, False), field_row("status_code", sc, True),
                               field_row("latency_ms", lat, True)).alias("rows"))
            .select(F.explode("rows").alias("r")).select("r.*"))


# ---------------------------------------------------------------- redelivery and timing

def dedup_decisions(typed: DataFrame) -> DataFrame:
    """For each event id landed more than once (after the heartbeat filter): copies,
    first and winning landing time, and whether the copies' content differed."""
    content = F.struct(*[c for c in SILVER_COLUMNS if c not in ("event_id", "landed_at")])
    return (typed.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("winner_landed_at"), F.min(content).alias("_lo"),
                 F.max(content).alias("_hi"))
            .where(F.col("copies") >= 2)
            .select("event_id", "copies", "first_landed_at", "winner_landed_at",
                    (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("content_changed")))


def duplicate_delivery_report(bronze: DataFrame) -> DataFrame:
    """Per channel: deliveries, distinct ids, ids delivered twice or more, longest redelivery delay."""
    per_id = (bronze.where(P.is_json_string("raw_payload", "event_id"))
              .select("channel", P.field_text("raw_payload", "event_id").alias("event_id"), "landed_at")
              .groupBy("channel", "event_id")
              .agg(F.count(F.lit(1)).alias("n"), exact_seconds(F.min("landed_at"), F.max("landed_at")).alias("span")))
    return (per_id.groupBy("channel")
            .agg(F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("distinct_ids"),
                 F.count_if(F.col("n") >= 2).alias("redelivered_ids"),
                 F.coalesce(F.max(F.when(F.col("n") >= 2, F.col("span"))), F.lit(0.0)).alias("max_redelivery_seconds")))


def late_arrival_report(silver: DataFrame, late_after_s: int = LATE_AFTER_SECONDS) -> DataFrame:
    delay = exact_seconds("event_ts", "landed_at")
    return (silver.withColumn("_d", delay).groupBy("service")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("_d") > late_after_s).alias("late_events"),
                 F.count_if(F.col("_d") < 0).alias("early_events"), F.max("_d").alias("max_delay_seconds")))


def clock_skew_events(silver: DataFrame, limit_s: int = SKEW_LIMIT_SECONDS) -> DataFrame:
    skew = exact_seconds("event_ts", "landed_at")
    return (silver.where(F.col("event_ts").isNotNull())
            .select("event_id", "service", "event_ts", "landed_at", skew.alias("skew_seconds"))
            .where((F.col("event_ts") > F.col("landed_at")) | (F.col("skew_seconds") > limit_s)))


# ---------------------------------------------------------------- catalog conformance

def _strip(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def service_name_anomalies(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Service values the catalog does not list exactly, with a likely intended name."""
    names = catalog.select("service")
    per_value = silver.groupBy("service").agg(F.count(F.lit(1)).alias("events"))
    unknown = per_value.join(names, "service", "left_anti")
    folded = names.select(F.lower("service").alias("_fold"), F.col("service").alias("_canon"))
    return (unknown.withColumn("_fold", F.lower(_strip(F.col("service"))))
            .join(folded, "_fold", "left")
            .groupBy("service", "events").agg(F.min("_canon").alias("canonical"))
            .select("service", "events", "canonical"))


def endpoint_catalog_violations(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Endpoints called on a catalogued service that its entry does not list."""
    listed = catalog.select("service", "endpoints")
    return (silver.select("service", "endpoint").join(listed, "service")
            .where(F.col("endpoint").isNull() | ~F.array_contains("endpoints", F.col("endpoint")))
            .groupBy("service", "endpoint").agg(F.count(F.lit(1)).alias("events")))


def service_liveness(bronze: DataFrame, as_of: Column) -> DataFrame:
    """Per sending service: last heartbeat, last request and seconds quiet."""
    v = F.col("raw_payload")
    is_hb = F.coalesce(P.field_text(v, "level") == "HEARTBEAT", F.lit(False))
    return (bronze.where(P.is_json_string(v, "service"))
            .select(P.field_text(v, "service").alias("service"), is_hb.alias("_hb"), "landed_at")
            .groupBy("service")
            .agg(F.max(F.when(F.col("_hb"), F.col("landed_at"))).alias("last_heartbeat_at"),
                 F.max(F.when(~F.col("_hb"), F.col("landed_at"))).alias("last_request_at"))
            .withColumn("quiet_seconds",
                        seconds_crossed(F.greatest("last_heartbeat_at", "last_request_at"), as_of)))


# ---------------------------------------------------------------- layer invariants

def layer_consistency(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Invariants linking Silver and Gold, each with its violation count."""
    dup_ids = (silver.groupBy("event_id").count().where(F.col("count") > 1)
               .agg(F.count(F.lit(1)).alias("v")).select(F.lit("silver_ids_unique").alias("check_name"), "v"))
    dup_keys = (gold.groupBy("service", "minute_bucket").count().where(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("v")).select(F.lit("gold_keys_unique").alias("check_name"), "v"))
    silver_total = silver.agg(F.count(F.lit(1))).scalar()
    match = (gold.agg(F.coalesce(F.sum("request_count"), F.lit(0)).alias("g"))
             .select(F.lit("requests_match_silver").alias("check_name"), F.abs(F.col("g") - silver_total).alias("v")))
    within = (gold.agg(F.count_if(F.col("error_count") > F.col("request_count")).alias("v"))
              .select(F.lit("errors_within_requests").alias("check_name"), "v"))
    return (dup_ids.unionByName(dup_keys).unionByName(match).unionByName(within)
            .select("check_name", (F.col("v") == 0).alias("passed"), F.col("v").cast("long").alias("violations")))


class LayerCheckFailed(RuntimeError):
    """Raised when a layer invariant does not hold."""


def assert_consistent(checks: DataFrame) -> list:
    """Collect the (four) check rows and fail the run if any check failed."""
    rows = checks.collect()
    failed = [r.check_name for r in rows if not r.passed]
    if failed:
        raise LayerCheckFailed("layer checks failed: " + ", ".join(failed))
    return rows
