"""Incident analysis: degraded minutes, incident runs, their timeline, impact and cause.

Interval work is done by expanding each incident into the minutes it covers
and equi-joining on (service, minute): the intermediate size is linear in the
covered minutes, never all pairs of rows that share a service.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import stats as S
from tidewatch.functions.timeutil import minute_bucket, shift_minutes
from tidewatch.operators.ranking import rank_within
from tidewatch.operators.silver import broadcast_if_few

MIN_ERROR_RATE = 0.5
MIN_P95_MS = 1000.0
MIN_REQUESTS = 1
LEAD_MINUTES = 5


def _one_minute() -> Column:
    return F.expr("INTERVAL 1 MINUTE")


def degraded_minutes(gold: DataFrame, min_error_rate: float = MIN_ERROR_RATE,
                     min_p95_ms: float = MIN_P95_MS, min_requests: int = MIN_REQUESTS) -> DataFrame:
    """Every keyed Gold row with a degraded flag (error_count carried along).

    A minute is degraded when it has at least `min_requests` and its error
    rate or its P95 reaches the threshold; a NULL P95 never does.
    """
    flag = (F.col("request_count") >= min_requests) & (
        (F.col("error_rate") >= min_error_rate) | F.coalesce(F.col("p95_latency_ms") >= min_p95_ms, F.lit(False))
    )
    return (gold.where(F.col("service").isNotNull() & F.col("minute_bucket").isNotNull())
            .select("service", "minute_bucket", "request_count", "error_count", "error_rate",
                    "p95_latency_ms", flag.alias("degraded")))


def incident_windows(degraded: DataFrame) -> DataFrame:
    """Maximal runs of consecutive degraded minutes per service.

    Gaps and islands over degraded minutes only: a minute minus its rank
    within the service is constant along a run.  The window is partitioned by
    service over Gold rows, at most one per minute of history per service.
    """
    bad = degraded.where("degraded").select("service", "minute_bucket")
    w = Window.partitionBy("service").orderBy("minute_bucket")
    island = F.timestamp_add("MINUTE", -F.row_number().over(w), F.col("minute_bucket"))
    return (
        bad.withColumn("_island", island)
        .groupBy("service", "_island")
        .agg(F.min("minute_bucket").alias("incident_start"), F.count(F.lit(1)).alias("minutes"))
        .select("service", "incident_start",
                F.timestamp_add("MINUTE", F.col("minutes"), F.col("incident_start")).alias("incident_end"),
                "minutes")
    )


def incident_minutes(incidents: DataFrame, lead_minutes: int = 0) -> DataFrame:
    """One row per incident and covered minute, from `lead_minutes` before the start."""
    first = shift_minutes("incident_start", -lead_minutes)
    last = F.timestamp_add("MINUTE", F.lit(-1), F.col("incident_end"))
    return incidents.select("service", "incident_start", "incident_end",
                            F.explode(F.sequence(first, last, _one_minute())).alias("minute_bucket"))


def incident_timeline(degraded: DataFrame, incidents: DataFrame, lead_minutes: int = LEAD_MINUTES) -> DataFrame:
    """Health of each incident's service from `lead_minutes` before it to its end."""
    return (
        incident_minutes(incidents, lead_minutes)
        .join(degraded, ["service", "minute_bucket"])
        .select("service", "incident_start", "minute_bucket", "request_count", "error_count", "error_rate",
                "p95_latency_ms", "degraded")
    )


def _events_in_incidents(silver: DataFrame, incidents: DataFrame) -> DataFrame:
    """Silver rows of a service inside one of its incidents, tagged with its start."""
    covered = incident_minutes(incidents).select("service", "minute_bucket", "incident_start")
    return (silver.where(F.col("service").isNotNull() & F.col("event_ts").isNotNull())
            .withColumn("minute_bucket", minute_bucket("event_ts"))
            .join(covered, ["service", "minute_bucket"]))


def incident_impact(silver: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per incident: requests, errors, pooled rate, exact P95, affected endpoints and regions."""
    err = S.is_error()
    return (
        _events_in_incidents(silver, incidents)
        .groupBy("service", "incident_start")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(err).alias("errors"),
             S.p95().alias("p95_latency_ms"),
             F.sort_array(F.collect_set(F.when(err, F.col("endpoint")))).alias("endpoints"),
             F.sort_array(F.collect_set(F.when(err, F.col("region")))).alias("regions"))
        .select("service", "incident_start", "requests", "errors",
                S.div0("errors", "requests").alias("error_rate"), "p95_latency_ms", "endpoints", "regions")
    )


def within_incidents(events: DataFrame, minutes: DataFrame) -> DataFrame:
    """The events of a service inside one of its incidents, as they are; `minutes` come from `covered_minutes`."""
    return events.join(minutes, (F.col("service") == F.col("_service")) & (minute_bucket("event_ts") == F.col("_minute")),
                       "left_semi")


def covered_minutes(incidents: DataFrame) -> DataFrame:
    """The services and minutes that incidents cover, for `within_incidents`; unless they are many, no event is shuffled for them."""
    return broadcast_if_few(incident_minutes(incidents).select(F.col("service").alias("_service"),
                                                               F.col("minute_bucket").alias("_minute")))


def recent_errors(silver: DataFrame, as_of: Column, minutes: int = 5) -> DataFrame:
    """Error rows whose event minute is at or after as_of minus `minutes`."""
    return silver.where(S.is_error() & (minute_bucket("event_ts") >= shift_minutes(as_of, -minutes)))


def top_error_messages(errors: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent messages per service, with first and last time seen."""
    per_msg = errors.groupBy("service", "message").agg(
        F.count(F.lit(1)).alias("errors"), F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"))
    w = Window.partitionBy("service").orderBy(F.col("errors").desc(), F.col("message").asc_nulls_last())
    return (per_msg.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("service", "rank", "message", "errors", "first_seen", "last_seen"))


def _pair_counts(errors: DataFrame, scope: tuple[str, ...]) -> DataFrame:
    """Errors per (scope, dependency, message) with status split, P95 and share of the scope."""
    keys = list(scope) + ["dependency", "message"]
    per_pair = errors.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_if(F.col("status_code") == 500).alias("status_500"),
        F.count_if(F.col("status_code") == 503).alias("status_503"),
        S.p95().alias("p95_latency_ms"))
    totals = errors.groupBy(*scope).agg(F.count(F.lit(1)).alias("_scope_errors"))
    on = [per_pair[k].eqNullSafe(totals[k]) for k in scope]
    return (per_pair.join(totals, on)
            .select(per_pair["*"], (per_pair["errors"] / totals["_scope_errors"]).alias("share")))


def _cause_order() -> list[Column]:
    return [F.col("share").desc(), F.col("dependency").asc_nulls_last(), F.col("message").asc_nulls_last()]


def cause_candidates(errors: DataFrame, scope: tuple[str, ...] = ("service",)) -> DataFrame:
    """(dependency, message) pairs ranked per scope by their share of its errors.

    The ranking is distributed (see `operators.ranking`), so a service with
    very many distinct error messages is not ranked in a single task.
    """
    return rank_within(_pair_counts(errors, scope), scope, _cause_order())


def suspected_cause(candidates: DataFrame, scope: tuple[str, ...] = ("service",)) -> DataFrame:
    """Per scope, the best-ranked candidate that names a dependency."""
    named = candidates.where(F.col("dependency").isNotNull())
    best = named.groupBy(*scope).agg(F.min("rank").alias("rank"))
    on = [named[k].eqNullSafe(best[k]) for k in scope] + [named["rank"] == best["rank"]]
    return named.join(best, on).select(named["*"])


def best_named_cause(errors: DataFrame, scope: tuple[str, ...]) -> DataFrame:
    """Per scope, the top candidate naming a dependency, found with one aggregate.

    Equivalent to the first named row of `cause_candidates`: greatest share,
    then smallest dependency, then smallest message with NULL last.
    """
    pairs = _pair_counts(errors, scope).where(F.col("dependency").isNotNull())
    best = F.min(F.struct(
        (-F.col("share")).alias("_s"), F.col("dependency").alias("_d"), F.col("message").isNull().alias("_mn"),
        F.col("message").alias("_m"), F.col("errors").alias("_e"), F.col("share").alias("_share")))
    return pairs.groupBy(*scope).agg(best.alias("_b")).select(
        *scope, F.col("_b._d").alias("dependency"), F.col("_b._m").alias("message"),
        F.col("_b._e").alias("errors"), F.col("_b._share").alias("share"))


def incident_report(silver: DataFrame, incidents: DataFrame) -> DataFrame:
    """One row per incident: impact, minute timeline, suspected cause and a summary."""
    impact = incident_impact(silver, incidents)
    errors = _events_in_incidents(silver, incidents).where(S.is_error())
    cause = best_named_cause(errors, ("service", "incident_start"))
    timeline = F.sequence(F.col("incident_start"), F.timestamp_add("MINUTE", F.lit(-1), F.col("incident_end")),
                          _one_minute())
    cause_text = F.when(F.col("suspected_dependency").isNull(), F.lit("unknown")).otherwise(
        F.concat("suspected_dependency",
                 F.coalesce(F.concat(F.lit(" ("), "suspected_message", F.lit(")")), F.lit(""))))
    summary = F.concat(
        F.col("service"), F.lit(" degraded from "), F.date_format("incident_start", "yyyy-MM-dd HH:mm"),
        F.lit(" to "), F.date_format("incident_end", "yyyy-MM-dd HH:mm"), F.lit(" UTC: "),
        F.col("errors").cast("string"), F.lit(" of "), F.col("requests").cast("string"),
        F.lit(" requests failed. Suspected cause: "), cause_text, F.lit("."))
    return (
        incidents.join(impact, ["service", "incident_start"], "left")
        .join(cause.select("service", "incident_start", F.col("dependency").alias("suspected_dependency"),
                           F.col("message").alias("suspected_message")),
              ["service", "incident_start"], "left")
        .select("service", "incident_start", "incident_end",
                F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
                F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
                F.coalesce("error_rate", F.lit(0.0)).alias("error_rate"), "p95_latency_ms",
                timeline.alias("timeline"), "suspected_dependency", "suspected_message")
        .withColumn("summary", summary)
    )


def incident_summary_by_service(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("service").agg(
        F.count(F.lit(1)).alias("incidents"), F.sum("minutes").alias("degraded_minutes"),
        F.max("minutes").alias("longest_minutes"), F.min("incident_start").alias("first_start"),
        F.max("incident_end").alias("last_end"))


def concurrent_incidents(incidents: DataFrame) -> DataFrame:
    """Pairs of incidents in different services whose [start, end) intervals overlap.

    Each incident is listed under every hour it touches and pairs meet on the
    hour; a pair is kept only under the hour of its later start, so it is
    produced once.  Work grows with overlapping pairs, not with all incidents
    of a period.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    last_hour = F.date_trunc("hour", F.timestamp_add("MICROSECOND", F.lit(-1), F.col("incident_end")))
    by_hour = incidents.select(
        "service", "incident_start", "incident_end",
        F.explode(F.sequence(F.date_trunc("hour", "incident_start").cast("timestamp_ntz"),
                             last_hour.cast("timestamp_ntz"), hour)).alias("hour"))
    a = by_hour.select(*[F.col(c).alias(f"{c}_a") for c in ("service", "incident_start", "incident_end")], "hour")
    b = by_hour.select(*[F.col(c).alias(f"{c}_b") for c in ("service", "incident_start", "incident_end")], "hour")
    later = F.greatest("incident_start_a", "incident_start_b")
    earlier_end = F.least("incident_end_a", "incident_end_b")
    return (
        a.join(b, "hour")
        .where((F.col("service_a") < F.col("service_b")) & (later < earlier_end)
               & (F.date_trunc("hour", later).cast("timestamp_ntz") == F.col("hour")))
        .select(F.col("service_a"), F.col("incident_start_a").alias("start_a"), F.col("service_b"),
                F.col("incident_start_b").alias("start_b"),
                (F.timestamp_diff("MINUTE", later, earlier_end)).alias("overlap_minutes"))
    )


def dependency_blast_radius(silver: DataFrame) -> DataFrame:
    """Per downstream dependency named on errors: errors, services touched, first and last time."""
    return (silver.where(S.is_error() & F.col("dependency").isNotNull())
            .groupBy("dependency")
            .agg(F.count(F.lit(1)).alias("errors"), F.sort_array(F.collect_set("service")).alias("services"),
                 F.min("event_ts").alias("first_seen"), F.max("event_ts").alias("last_seen")))


def slowest_requests(silver: DataFrame, k: int = 5) -> DataFrame:
    """Per service, the k slowest requests (latency, then newest, then id).

    A window with a per-partition limit: Spark keeps only the top k of each
    service per input partition before the shuffle, so a busy service sends
    k rows per partition, not its whole history.
    """
    w = Window.partitionBy("service").orderBy(F.col("latency_ms").desc(), F.col("event_ts").desc_nulls_last(),
                                              F.col("event_id").asc_nulls_last())
    return (silver.where(F.col("latency_ms").isNotNull() & F.col("service").isNotNull())
            .withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("service", "rank", "event_id", "latency_ms", "event_ts", "endpoint"))


def error_message_patterns(silver: DataFrame, minutes: int = 5) -> DataFrame:
    """Error messages grouped by their first line with every number replaced by `#`.

    A pattern is new when all its timed errors lie in the last `minutes` before
    the newest event.  Silver is read once: it is counted per pattern, service
    and minute, and only those counts are stored to find the newest event first.
    """
    first_line = F.regexp_extract("message", r"^[^\n\r]*", 0)
    counts = (silver.groupBy(F.when(S.is_error(), F.regexp_replace(first_line, "[0-9]+", "#")).alias("pattern"),
                             "service", minute_bucket("event_ts").alias("minute"))
              .agg(F.count(F.lit(1)).alias("errors"), F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
              .checkpoint())
    since = shift_minutes(counts.agg(F.max("last")).scalar(), -minutes)
    errors_if = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("errors"))), F.lit(0))
    return (counts.where(F.col("pattern").isNotNull()).withColumn("recent", F.col("minute") >= since)
            .groupBy("pattern").agg(
                F.sum("errors").alias("errors"), F.sort_array(F.collect_set("service")).alias("services"),
                F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
                errors_if(F.col("recent")).alias("recent_errors"), errors_if(~F.col("recent")).alias("_earlier"))
            .withColumn("is_new", (F.col("recent_errors") > 0) & (F.col("_earlier") == 0)).drop("_earlier"))


def trace_service_map(silver: DataFrame) -> DataFrame:
    """Which service follows which within a trace, how often, and how often the second one fails."""
    order = Window.partitionBy("trace_id").orderBy("event_ts", F.col("event_id").asc_nulls_last())
    hops = (silver.where("trace_id is not null and service is not null and event_ts is not null")
            .select("trace_id", F.lag("service").over(order).alias("from_service"), F.col("service").alias("to_service"),
                    F.lag("event_ts").over(order).alias("_before"), "event_ts", "status_code")
            .where("from_service <> to_service"))
    gap = F.timestamp_diff("MICROSECOND", F.col("_before"), F.col("event_ts")) / F.lit(1000.0)
    return hops.groupBy("from_service", "to_service").agg(
        F.count(F.lit(1)).alias("hops"), F.count_distinct("trace_id").alias("traces"),
        S.error_count().alias("failed_hops"), S.exact_percentile(gap, 0.5).alias("median_gap_ms"))
