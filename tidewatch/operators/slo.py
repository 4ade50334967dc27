"""Service-level objectives: error-budget burn over a short and a long window, and
team roll-ups of recent health.

Each catalogued service gets an availability target by its tier; the error
budget is the allowed failure fraction.  The burn rate of a window is its
pooled error rate divided by the budget: 1.0 spends the budget exactly over
the objective's period.  Paging on both a short and a long window at once is
the usual multiwindow rule: the long window shows the burn is real, the
short one that it is still happening.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import stats as S
from tidewatch.functions.timeutil import shift_minutes

# Availability target by catalog tier (1 is the most critical).
TIER_TARGETS = {1: 0.999, 2: 0.995, 3: 0.99}
SHORT_MINUTES = 5
LONG_MINUTES = 60
# Burn rate that spends 2% of a 30-day budget within one hour.
PAGE_BURN_RATE = 14.4


def _target(tier: Column) -> Column:
    expr = None
    for t, target in TIER_TARGETS.items():
        expr = F.when(tier == t, F.lit(target)) if expr is None else expr.when(tier == t, F.lit(target))
    return expr.otherwise(F.lit(min(TIER_TARGETS.values())))


def _window_totals(serving: DataFrame, as_of: Column, minutes: int, suffix: str) -> DataFrame:
    return (serving.where(F.col("minute_bucket") >= shift_minutes(as_of, -minutes))
            .groupBy("service")
            .agg(F.sum("request_count").alias(f"requests_{suffix}"), F.sum("error_count").alias(f"_errors_{suffix}")))


def error_budget_burn(serving: DataFrame, catalog: DataFrame, as_of: Column,
                      short_minutes: int = SHORT_MINUTES, long_minutes: int = LONG_MINUTES,
                      page_burn_rate: float = PAGE_BURN_RATE) -> DataFrame:
    """Per catalogued service with traffic in the long window: both burn rates and a page flag."""
    short = _window_totals(serving, as_of, short_minutes, "short")
    long = _window_totals(serving, as_of, long_minutes, "long")
    slo = catalog.select("service", "tier", _target(F.col("tier")).alias("slo_target"))
    budget = F.lit(1.0) - F.col("slo_target")
    rate_short = S.div0(F.coalesce("_errors_short", F.lit(0)), F.coalesce("requests_short", F.lit(0)))
    rate_long = S.div0("_errors_long", "requests_long")
    return (long.join(short, "service", "left").join(slo, "service")
            .select("service", "tier", "slo_target",
                    F.coalesce("requests_short", F.lit(0)).cast("long").alias("requests_short"),
                    rate_short.alias("error_rate_short"), (rate_short / budget).alias("burn_rate_short"),
                    F.col("requests_long").cast("long").alias("requests_long"),
                    rate_long.alias("error_rate_long"), (rate_long / budget).alias("burn_rate_long"))
            .withColumn("page", (F.col("burn_rate_short") >= page_burn_rate)
                        & (F.col("burn_rate_long") >= page_burn_rate)))


def team_health(serving: DataFrame, catalog: DataFrame, as_of: Column, minutes: int = 5) -> DataFrame:
    """Per owning team over the recent window: traffic, pooled error rate and its worst service.

    Only services the catalog lists exactly are attributed to a team; the
    per-service totals are one row per service, so the catalog join and the
    per-team ranking stay small whatever the traffic.
    """
    per_service = (serving.where(F.col("minute_bucket") >= shift_minutes(as_of, -minutes))
                   .groupBy("service")
                   .agg(F.sum("request_count").alias("requests"), F.sum("error_count").alias("errors"))
                   .join(catalog.select("service", "team"), "service"))
    per_service = per_service.withColumn("error_rate", S.div0("errors", "requests"))
    worst = Window.partitionBy("team").orderBy(F.col("error_rate").desc(), F.col("service").asc())
    ranked = per_service.withColumn("_r", F.row_number().over(worst))
    top = ranked.where("_r = 1").select("team", F.col("service").alias("worst_service"),
                                         F.col("error_rate").alias("worst_error_rate"))
    totals = per_service.groupBy("team").agg(F.count(F.lit(1)).alias("services"),
                                             F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    return (totals.join(top, "team")
            .select("team", "services", "requests", "errors", S.div0("errors", "requests").alias("error_rate"),
                    "worst_service", "worst_error_rate"))
