"""Outages: incidents of several services that fail together on a shared dependency.

Two incidents belong together if they overlap or touch in time and errors of
both name the same dependency.  No pairs are built for this: for each
dependency, its incidents in order of time fall into stretches without a gap,
and incidents in one stretch belong together.  Incidents that name several
dependencies then connect their stretches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import stats as S
from tidewatch.functions.timeutil import minute_bucket
from tidewatch.operators.incidents import incident_minutes


def named_dependencies(events: DataFrame, incidents: DataFrame) -> DataFrame:
    """Each dependency that errors within an incident name, once per incident."""
    errors = (events.where(S.is_error() & F.col("dependency").isNotNull())
              .select("service", minute_bucket("event_ts").alias("minute_bucket"), "dependency").distinct())
    return (errors.join(incident_minutes(incidents), ["service", "minute_bucket"])
            .select("service", "incident_start", "incident_end", "dependency").distinct())


def stretches(named: DataFrame) -> DataFrame:
    """(incident, stretch): the stretches of overlapping or touching incidents that each incident lies in."""
    earlier = Window.partitionBy("dependency").orderBy("incident_start", "service")
    apart = F.col("incident_start") > F.max("incident_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    return (named.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("number", F.sum("begins").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
            .select(F.struct("incident_start", "service").alias("incident"), F.struct("dependency", "number").alias("stretch")))


def first_incidents(held: DataFrame) -> DataFrame:
    """(incident, first): the earliest incident that shared stretches lead to, directly or through others.

    Each round looks one stretch further and then follows the incident found
    to the first one it knows itself, so long chains take few rounds.
    """
    held = held.checkpoint()
    groups = held.select("incident", F.col("incident").alias("first")).distinct()
    while True:
        reached = held.join(groups, "incident").groupBy("stretch").agg(F.min("first").alias("first"))
        nearer = held.join(reached, "stretch").groupBy("incident").agg(F.min("first").alias("first"))
        known = groups.select(F.col("incident").alias("first"), F.col("first").alias("further"))
        after = nearer.join(known, "first").select("incident", F.col("further").alias("first")).checkpoint()
        if after.join(groups, ["incident", "first"], "left_anti").isEmpty():
            return after
        groups = after


def outage_groups(events: DataFrame, incidents: DataFrame, impact: DataFrame) -> DataFrame:
    """One row per outage: where it began, how it spread and what it cost.

    An incident that shares no dependency with another is an outage by itself.
    `services` are in the order in which they failed, ties by name.
    """
    named = named_dependencies(events, incidents).checkpoint()
    key = ["service", "incident_start"]
    own = F.struct("incident_start", "service")
    known = first_incidents(stretches(named)).select("incident.service", "incident.incident_start", "first")
    grouped = incidents.join(known, key, "left").withColumn("first", F.coalesce("first", own))
    dependencies = (named.join(known, key).groupBy("first")
                    .agg(F.sort_array(F.collect_set("dependency")).alias("dependencies")))
    services = grouped.join(impact.select(*key, "requests", "errors"), key, "left").groupBy("first", "service").agg(
        F.min("incident_start").alias("start"), F.max("incident_end").alias("end"), F.count(F.lit(1)).alias("incidents"),
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    outages = services.groupBy("first").agg(
        F.min("start").alias("outage_start"), F.max("end").alias("outage_end"),
        F.sort_array(F.collect_list(F.struct("start", "service")))["service"].alias("services"),
        *[F.sum(name).alias(name) for name in ("incidents", "requests", "errors")])
    return outages.join(dependencies, "first", "left").select(
        "outage_start", F.col("services")[0].alias("first_service"), "outage_end", "services", "incidents",
        F.coalesce("dependencies", F.array().cast("array<string>")).alias("dependencies"), "requests", "errors")
