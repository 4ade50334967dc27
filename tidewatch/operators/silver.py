"""Silver: typed events, heartbeats dropped, latest landed copy of each event id.

The heartbeat filter runs before deduplication, so a later heartbeat copy
can never displace a real event.  Deduplication keeps, per exact event_id
(all NULL ids forming one group), the copy with the greatest landed_at; ties
go to the greatest remaining columns in column order with NULLs lowest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import payload as P
from tidewatch.schemas import SILVER_COLUMNS

HEARTBEAT = "HEARTBEAT"
FEW_IDS = 1_000_000  # about 50 MB

# The leading Silver columns, up to the last one that health aggregates read.
HEALTH_COLUMNS = SILVER_COLUMNS[:SILVER_COLUMNS.index("latency_ms") + 1]


def flatten_events(bronze: DataFrame, payload: str = "raw_payload") -> DataFrame:
    """Extract and type the eleven payload keys, renaming level to log_level."""
    v = F.col(payload)
    cols = {
        "event_id": P.field_text(v, "event_id"),
        "event_ts": P.event_time(v),
        "service": P.field_text(v, "service"),
        "log_level": P.field_text(v, "level"),
        "status_code": P.whole_number(P.field_text(v, "status_code")),
        "latency_ms": P.whole_number(P.field_text(v, "latency_ms")),
        "endpoint": P.field_text(v, "endpoint"),
        "region": P.field_text(v, "region"),
        "trace_id": P.field_text(v, "trace_id"),
        "dependency": P.field_text(v, "dependency"),
        "message": P.field_text(v, "message"),
    }
    return bronze.select(*[cols[c].alias(c) for c in SILVER_COLUMNS if c != "landed_at"], "landed_at")


def drop_heartbeats(events: DataFrame) -> DataFrame:
    """Keep real requests: a NULL level is dropped, and the match is case-sensitive."""
    return events.where(F.col("log_level") != HEARTBEAT)


def dedup_latest(events: DataFrame, key: str = "event_id", columns: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """One row per key: the latest-landed copy, ties broken on the other columns.

    Expressed as a max over a struct led by landed_at: struct ordering puts
    NULLs lowest, exactly the tie rule.  The aggregate pre-reduces on the map
    side, so even a hot key (all NULL ids) reaches the shuffle as one row per
    input partition.

    `columns` may name just the first ones of Silver, as the leading fields of
    the greatest struct are the greatest leading fields; the rest is then
    neither extracted nor shuffled.
    """
    order = ["landed_at"] + [c for c in columns if c not in (key, "landed_at")]
    winner = F.max(F.struct(*order)).alias("_w")
    return events.groupBy(key).agg(winner).select(key, *[F.col("_w")[c].alias(c) for c in order])\
        .select(*columns)


def latest_before_and_after(events: DataFrame, early: Column, columns: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """The winners among the `early` copies and those among all, from one pass over the events.

    `version` is `before` for the first and `after` for the second.
    """
    order = ["landed_at"] + [c for c in columns if c not in ("event_id", "landed_at")]
    copy = F.struct(*order)
    winners = events.groupBy("event_id").agg(F.max(F.when(early, copy)).alias("before"), F.max(copy).alias("after"))
    versions = F.array(*[F.struct(F.lit(v).alias("version"), F.col(v).alias("row")) for v in ("before", "after")])
    return (winners.select("event_id", F.explode(versions).alias("_v")).where("_v.row is not null")
            .select("_v.version", "event_id", *[F.col("_v.row")[c].alias(c) for c in order]).select("version", *columns))


def broadcast_if_few(keys: DataFrame) -> DataFrame:
    """`keys`, computed once; up to FEW_IDS of them are broadcast, so that a join with them shuffles no event."""
    keys = keys.checkpoint()
    return F.broadcast(keys) if keys.count() <= FEW_IDS else keys


def latest_among(copies: DataFrame, wanted: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The Silver rows that `wanted` keeps, without deduplicating the others.

    `wanted` filters or semi-joins events row by row.  An event it keeps is
    itself one of the copies it keeps, so only ids with such a copy compete.
    Those ids are found first.  If they are few, they are broadcast and no
    other event is shuffled, whatever the history.
    """
    ids = broadcast_if_few(wanted(copies).select("event_id").distinct())
    rivals = copies.join(ids, copies["event_id"].eqNullSafe(ids["event_id"]), "left_semi")
    return wanted(dedup_latest(rivals))


def typed_requests(bronze: DataFrame) -> DataFrame:
    """Typed Bronze rows without heartbeats: the rows deduplication competes over."""
    return drop_heartbeats(flatten_events(bronze))


def silver_events(bronze: DataFrame) -> DataFrame:
    """The Silver table from Bronze rows."""
    return dedup_latest(typed_requests(bronze))
