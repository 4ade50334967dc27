"""Query jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input Parquet tables
(`log_records`, `channel_status`, `service_catalog`) and returns a
DataFrame.  Jobs that need health and a few minutes of events checkpoint Gold
and deduplicate only those events; the consistency checks, which compare all of
Silver, checkpoint that.  The rest stay lazy until the caller asks for rows.  Only small
results reach the driver (the four consistency checks, which must fail the
run when one does not hold).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import stats as S
from tidewatch.functions.timeutil import minute_bucket, shift_minutes
from tidewatch.operators import anomalies as AN
from tidewatch.operators import approx as A
from tidewatch.operators import audit as AU
from tidewatch.operators import dashboard as D
from tidewatch.operators import health as H
from tidewatch.operators import incidents as I
from tidewatch.operators import outages as O
from tidewatch.operators import semantic as SEM
from tidewatch.operators import slo as SLO
from tidewatch.operators import trends as TR
from tidewatch.operators.silver import HEALTH_COLUMNS, latest_before_and_after
from tidewatch.plans.layers import from_folder
from tidewatch.schemas import GOLD_COLUMNS, SILVER_COLUMNS
from tidewatch.sources import bronze as bronze_src
from tidewatch.sources.channel import read_channel_status, read_log_records, read_service_catalog


# ---------------------------------------------------------------- layers

def silver_layer(spark: SparkSession, folder: str) -> DataFrame:
    return from_folder(spark, folder).silver.select(*SILVER_COLUMNS)


def gold_layer(spark: SparkSession, folder: str) -> DataFrame:
    return from_folder(spark, folder).gold.select(*GOLD_COLUMNS)


# ---------------------------------------------------------------- dashboard

def recent_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per service over the five minutes before the newest event."""
    layers = from_folder(spark, folder, reuse_gold=True)
    return D.recent_health(layers.serving, layers.newest_event_ts())


def worst_service(spark: SparkSession, folder: str) -> DataFrame:
    layers = from_folder(spark, folder, reuse_gold=True)
    return D.worst_service(D.recent_health(layers.serving, layers.newest_event_ts()))


def worst_service_summary(spark: SparkSession, folder: str) -> DataFrame:
    return D.worst_service_summary(worst_service(spark, folder))


def rank_services(spark: SparkSession, folder: str) -> DataFrame:
    layers = from_folder(spark, folder, reuse_gold=True)
    return D.rank_services(D.recent_health(layers.serving, layers.newest_event_ts()))


def layer_freshness(spark: SparkSession, folder: str) -> DataFrame:
    layers = from_folder(spark, folder, reuse_gold=True)
    return D.layer_freshness(layers.bronze, layers.silver_landings, layers.gold, layers.serving,
                             layers.newest_landing())


def live_feed(spark: SparkSession, folder: str) -> DataFrame:
    layers = from_folder(spark, folder)
    return D.live_feed(layers.bronze, layers.newest_landing())


def latest_health(spark: SparkSession, folder: str) -> DataFrame:
    return D.latest_health(from_folder(spark, folder).gold)


def layer_preview(spark: SparkSession, folder: str) -> DataFrame:
    return D.layer_preview(from_folder(spark, folder).silver.select(*SILVER_COLUMNS))


def layer_row_count(spark: SparkSession, folder: str) -> DataFrame:
    layers = from_folder(spark, folder, reuse_gold=True)
    return D.row_count_from_gold(layers.bronze, layers.gold)


def silent_services(spark: SparkSession, folder: str) -> DataFrame:
    layers = from_folder(spark, folder, reuse_gold=True)
    return D.silent_services(layers.serving, read_service_catalog(spark, folder), layers.newest_event_ts())


# ---------------------------------------------------------------- health variants

def endpoint_health(spark: SparkSession, folder: str) -> DataFrame:
    return H.endpoint_health(from_folder(spark, folder).silver)


def hourly_health_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return H.hourly_health(from_folder(spark, folder).silver)


def daily_service_summary(spark: SparkSession, folder: str) -> DataFrame:
    return H.daily_summary(from_folder(spark, folder).silver)


def status_code_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return H.status_code_breakdown(from_folder(spark, folder).silver)


def latency_percentile_profile(spark: SparkSession, folder: str) -> DataFrame:
    return H.latency_profile(from_folder(spark, folder).silver)


def latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return H.latency_histogram(from_folder(spark, folder).silver)


# ---------------------------------------------------------------- recent windows

def region_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per service and region over the recent window, exact P95 over its events."""
    layers = from_folder(spark, folder, reuse_gold=True, reuse_events=True)
    return _recent_events(layers).transform(
        lambda df: H.health_by(df, ["service", "region"], "requests", "errors"))


def true_recent_p95(spark: SparkSession, folder: str) -> DataFrame:
    """Exact P95 over all recent events next to the worst per-minute P95."""
    layers = from_folder(spark, folder, reuse_gold=True, reuse_events=True)
    exact = _recent_events(layers).groupBy("service").agg(
        F.count(F.lit(1)).alias("events"), S.p95().alias("p95_latency_ms"))
    per_minute = D.recent_health(layers.serving, layers.newest_event_ts()).select(
        "service", F.col("p95_latency_ms").alias("max_minute_p95"))
    return exact.join(per_minute, exact["service"].eqNullSafe(per_minute["service"]), "left").select(
        exact["service"], "events", "p95_latency_ms", "max_minute_p95")


def approx_recent_p95(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_p95(_recent_events(from_folder(spark, folder, reuse_gold=True, reuse_events=True)))


def approx_distinct_traces(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_traces(from_folder(spark, folder).silver)


def approx_top_error_messages(spark: SparkSession, folder: str) -> DataFrame:
    return A.heavy_error_messages(from_folder(spark, folder).silver.where(S.is_error()))


def _recent_events(layers) -> DataFrame:
    """Silver rows whose event minute lies in the five minutes before the newest event."""
    since = shift_minutes(layers.newest_event_ts(), -D.RECENT_MINUTES)
    return layers.events(lambda events: events.where(minute_bucket("event_ts") >= since))


def _recent_errors(layers) -> DataFrame:
    as_of = layers.newest_event_ts()
    return layers.events(lambda events: I.recent_errors(events, as_of))


# ---------------------------------------------------------------- trends

def rolling_health_5m(spark: SparkSession, folder: str) -> DataFrame:
    return TR.rolling_health(from_folder(spark, folder).gold)


def worst_service_history(spark: SparkSession, folder: str) -> DataFrame:
    return TR.worst_service_history(from_folder(spark, folder).gold)


def gold_gap_filled(spark: SparkSession, folder: str) -> DataFrame:
    return TR.gap_filled(from_folder(spark, folder).gold)


def late_data_changed_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Gold before and after the deliveries that landed after the median landing time."""
    layers = from_folder(spark, folder)
    cutoff = TR.lower_median(layers.records, "landed_at")
    events = latest_before_and_after(layers.typed, F.col("landed_at") <= cutoff, HEALTH_COLUMNS)
    return TR.changed_buckets(H.health_by(events.withColumn("minute_bucket", minute_bucket("event_ts")),
                                          ["version", "service", "minute_bucket"]))


def latency_baseline_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return AN.latency_baseline_anomalies(from_folder(spark, folder).gold)


# ---------------------------------------------------------------- semantic metrics

def semantic_metrics_by_service(spark: SparkSession, folder: str) -> DataFrame:
    return SEM.semantic_query(from_folder(spark, folder).serving, SEM.ALL_METRICS, ["service"])


def semantic_metrics_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    return SEM.semantic_query(from_folder(spark, folder).serving, SEM.ALL_METRICS, ["minute_bucket"])


def semantic_metrics_overall(spark: SparkSession, folder: str) -> DataFrame:
    return SEM.semantic_query(from_folder(spark, folder).serving, SEM.ALL_METRICS)


def semantic_metrics_by_service_minute(spark: SparkSession, folder: str) -> DataFrame:
    return SEM.semantic_query(from_folder(spark, folder).serving, SEM.ALL_METRICS, ["service", "minute_bucket"])


def semantic_recent_metrics(spark: SparkSession, folder: str) -> DataFrame:
    layers = from_folder(spark, folder, reuse_gold=True)
    recent = F.col("minute_bucket") >= shift_minutes(layers.newest_event_ts(), -D.RECENT_MINUTES)
    return SEM.semantic_query(layers.serving, SEM.ALL_METRICS, ["service"], where=recent)


def service_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return SEM.service_scorecard(from_folder(spark, folder).serving)


def semantic_facts(spark: SparkSession, folder: str) -> DataFrame:
    return SEM.semantic_facts(from_folder(spark, folder).serving)


# A metric request phrased in the model's synonyms, as a user would type it.
SYNONYM_REQUEST = {"metrics": ("Traffic", "average error rate", "PEAK LATENCY", "total_errors"),
                   "dimensions": ("component",)}


def synonym_query(spark: SparkSession, folder: str) -> DataFrame:
    return SEM.semantic_query(from_folder(spark, folder).serving, SYNONYM_REQUEST["metrics"],
                              SYNONYM_REQUEST["dimensions"])


def error_rate_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return SEM.error_rate_comparison(from_folder(spark, folder).serving)


# ---------------------------------------------------------------- incidents

def degraded_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return I.degraded_minutes(from_folder(spark, folder).gold).drop("error_count")


def incident_windows(spark: SparkSession, folder: str) -> DataFrame:
    return I.incident_windows(I.degraded_minutes(from_folder(spark, folder).gold))


def incident_timeline(spark: SparkSession, folder: str) -> DataFrame:
    degraded = I.degraded_minutes(from_folder(spark, folder).gold)
    return I.incident_timeline(degraded, I.incident_windows(degraded))


def _events_within(layers, runs: DataFrame) -> DataFrame:
    """Silver rows of a service inside one of its incidents."""
    minutes = I.covered_minutes(runs)
    return layers.events(lambda events: I.within_incidents(events, minutes))


def incident_impact(spark: SparkSession, folder: str) -> DataFrame:
    layers = from_folder(spark, folder, reuse_gold=True, reuse_events=True)
    runs = I.incident_windows(I.degraded_minutes(layers.gold))
    return I.incident_impact(_events_within(layers, runs), runs)


def incident_report(spark: SparkSession, folder: str) -> DataFrame:
    """What happened in each incident; only the incidents' own events are stored, as two branches read them."""
    layers = from_folder(spark, folder, reuse_gold=True, reuse_events=True)
    runs = I.incident_windows(I.degraded_minutes(layers.gold))
    return I.incident_report(_events_within(layers, runs).checkpoint(), runs)


def incident_report_summary_text(spark: SparkSession, folder: str) -> DataFrame:
    """One sentence per incident, ready to paste into a ticket."""
    return incident_report(spark, folder).select("service", "incident_start", "summary")


def error_message_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Errors by message pattern, and which patterns are new in the last five minutes."""
    return I.error_message_patterns(from_folder(spark, folder).silver)


def trace_service_map(spark: SparkSession, folder: str) -> DataFrame:
    """Calls between services, derived from shared trace ids."""
    return I.trace_service_map(from_folder(spark, folder).silver)


def incident_summary_by_service(spark: SparkSession, folder: str) -> DataFrame:
    return I.incident_summary_by_service(incident_windows(spark, folder))


def concurrent_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return I.concurrent_incidents(incident_windows(spark, folder))


def outage_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents that failed together on a shared dependency, as one outage each."""
    layers = from_folder(spark, folder, reuse_gold=True, reuse_events=True)
    runs = I.incident_windows(I.degraded_minutes(layers.gold)).checkpoint()
    events = _events_within(layers, runs).checkpoint()
    return O.outage_groups(events, runs, I.incident_impact(events, runs))


def dependency_blast_radius(spark: SparkSession, folder: str) -> DataFrame:
    return I.dependency_blast_radius(from_folder(spark, folder).silver)


def recent_error_messages(spark: SparkSession, folder: str) -> DataFrame:
    return I.top_error_messages(_recent_errors(from_folder(spark, folder, reuse_gold=True, reuse_events=True)))


def root_cause_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Dependency and message pairs ranked by their share of recent errors, which two branches read."""
    errors = _recent_errors(from_folder(spark, folder, reuse_gold=True, reuse_events=True)).checkpoint()
    return I.cause_candidates(errors).select(
        "service", "dependency", "message", "errors", "status_500", "status_503", "p95_latency_ms", "share", "rank")


def suspected_cause(spark: SparkSession, folder: str) -> DataFrame:
    return I.suspected_cause(root_cause_candidates(spark, folder)).select(
        "service", "dependency", "message", "errors", "share")


def top_slowest_requests(spark: SparkSession, folder: str) -> DataFrame:
    silver = from_folder(spark, folder).silver
    return I.slowest_requests(silver)


# ---------------------------------------------------------------- ingest audits

def ingest_progress_report(spark: SparkSession, folder: str) -> DataFrame:
    return AU.ingest_progress(read_log_records(spark, folder))


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_src.rejected(read_log_records(spark, folder))


def payload_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    return AU.payload_key_drift(from_folder(spark, folder).bronze)


def payload_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return AU.payload_quality(from_folder(spark, folder).bronze)


def ingest_gap_detection(spark: SparkSession, folder: str) -> DataFrame:
    return AU.offset_gaps(read_log_records(spark, folder))


def resume_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return AU.resume_offsets(read_log_records(spark, folder))


def channel_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return AU.channel_reconciliation(read_channel_status(spark, folder), read_log_records(spark, folder))


def ingest_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return AU.ingest_rate_per_minute(read_log_records(spark, folder))


def ingest_lag_history(spark: SparkSession, folder: str) -> DataFrame:
    """How far events lag behind, per landing minute."""
    return AU.ingest_lag_history(read_log_records(spark, folder))


def dedup_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return AU.dedup_decisions(from_folder(spark, folder).typed)


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return AU.duplicate_delivery_report(from_folder(spark, folder).bronze)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return AU.late_arrival_report(from_folder(spark, folder).silver)


def clock_skew_events(spark: SparkSession, folder: str) -> DataFrame:
    return AU.clock_skew_events(from_folder(spark, folder).silver)


def service_name_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return AU.service_name_anomalies(from_folder(spark, folder).silver, read_service_catalog(spark, folder))


def endpoint_catalog_violations(spark: SparkSession, folder: str) -> DataFrame:
    return AU.endpoint_catalog_violations(from_folder(spark, folder).silver, read_service_catalog(spark, folder))


def service_liveness(spark: SparkSession, folder: str) -> DataFrame:
    layers = from_folder(spark, folder)
    return AU.service_liveness(layers.bronze, layers.newest_landing())


def layer_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """The Silver/Gold invariants; raises LayerCheckFailed when one does not hold."""
    layers = from_folder(spark, folder, reuse=True)
    checks = AU.layer_consistency(layers.silver, layers.gold)
    rows = AU.assert_consistent(checks)
    return spark.createDataFrame(rows, checks.schema)


# ---------------------------------------------------------------- objectives

def error_budget_burn(spark: SparkSession, folder: str) -> DataFrame:
    """Short- and long-window error-budget burn per catalogued service, with a page flag."""
    layers = from_folder(spark, folder, reuse_gold=True)
    return SLO.error_budget_burn(layers.serving, read_service_catalog(spark, folder), layers.newest_event_ts())


def team_health(spark: SparkSession, folder: str) -> DataFrame:
    """Recent health per owning team, with each team's worst service."""
    layers = from_folder(spark, folder, reuse_gold=True)
    return SLO.team_health(layers.serving, read_service_catalog(spark, folder), layers.newest_event_ts())
