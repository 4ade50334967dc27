"""The four layers as lazy DataFrames over one folder of input tables.

Every job starts here: Bronze is derived from the channel deliveries, Silver
from Bronze, Gold from Silver, and Serving is Gold's published copy.  Nothing
runs until a job asks for rows, so Catalyst sees one plan from the Parquet
scan to the result and prunes and pushes down across the layers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.operators import health, silver as silver_ops
from tidewatch.sources import bronze as bronze_src
from tidewatch.schemas import GOLD_COLUMNS, SILVER_COLUMNS
from tidewatch.sources import channel
from tidewatch.sources.tables import TableStore, stored_once

LANDINGS = T.StructType([T.StructField("newest_landed_at", T.TimestampNTZType())])


@dataclass
class Layers:
    """Lazy layers over channel records.

    With `reuse`, Silver is computed once and checkpointed to the shared
    checkpoint folder (cutting its lineage), for jobs that read it in more
    than one branch, for example a scalar subquery plus the main plan; each
    branch then scans the checkpoint instead of parsing and deduplicating
    the input again.

    With `reuse_gold`, for jobs that need Gold, the newest event time and at
    most a few of the events, Gold is checkpointed instead, a row per service
    and minute, and Silver is never stored.  `events` then gives the events.
    With `reuse_events` too, for jobs that call it, the typed events are stored
    before they are deduplicated, so that payloads are parsed for Gold and for
    the events at once.
    """

    records: DataFrame
    reuse: bool = False
    reuse_gold: bool = False
    reuse_events: bool = False

    @cached_property
    def bronze(self) -> DataFrame:
        return bronze_src.land(self.records)

    @cached_property
    def typed(self) -> DataFrame:
        """Typed, heartbeat-free Bronze rows: what deduplication competes over."""
        typed = silver_ops.typed_requests(self.bronze)
        return stored_once(typed, "typed") if self.reuse_events else typed

    @cached_property
    def silver(self) -> DataFrame:
        silver = silver_ops.dedup_latest(self.typed)
        return silver.checkpoint(eager=True) if self.reuse else silver

    @cached_property
    def _timed_gold(self) -> DataFrame:
        """Gold with each group's newest event and landing times; every Silver row is in a group."""
        latest = silver_ops.dedup_latest(self.typed, columns=(*silver_ops.HEALTH_COLUMNS, "landed_at"))
        return health.service_health(latest, newest=("event_ts", "landed_at")).checkpoint(eager=True)

    @cached_property
    def gold(self) -> DataFrame:
        if self.reuse_gold:
            return self._timed_gold.select(*GOLD_COLUMNS)
        if self.reuse:
            return health.service_health(self.silver)
        return health.service_health(silver_ops.dedup_latest(self.typed, columns=silver_ops.HEALTH_COLUMNS))

    @property
    def serving(self) -> DataFrame:
        return self.gold

    def events(self, wanted: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The Silver rows that `wanted` keeps, found without deduplicating all others."""
        return silver_ops.latest_among(self.typed, wanted)

    @property
    def silver_landings(self) -> DataFrame:
        """`landed_at` of Silver's newest row per service and minute, from the checkpointed Gold."""
        return self._timed_gold.select(F.col("newest_landed_at").alias("landed_at"))

    def newest_event_ts(self) -> Column:
        """The greatest non-NULL event time in Silver, as a scalar subquery."""
        if self.reuse_gold:
            return self._timed_gold.agg(F.max("newest_event_ts")).scalar()
        return self.silver.agg(F.max("event_ts")).scalar()

    def newest_landing(self) -> Column:
        """The greatest landed_at over all deliveries, rejected ones included."""
        return self.records.agg(F.max("landed_at")).scalar()


def from_folder(spark: SparkSession, folder: str, reuse: bool = False, reuse_gold: bool = False,
                reuse_events: bool = False) -> Layers:
    return Layers(channel.read_log_records(spark, folder), reuse, reuse_gold, reuse_events)


class StoredLayers:
    """The same layer interface over tables a batch build or the stream maintains.

    This is how dashboards and incident queries run in production: they scan
    the stored Silver, Gold and Serving tables (pruned by hour partition and
    column) instead of parsing raw deliveries again.
    """

    def __init__(self, store: TableStore):
        self.store = store

    @property
    def bronze(self) -> DataFrame:
        return self.store.read("bronze")

    @property
    def typed(self) -> DataFrame:
        return silver_ops.typed_requests(self.bronze)

    @property
    def silver(self) -> DataFrame:
        return self.store.read("silver").select(*SILVER_COLUMNS)

    def events(self, wanted: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return wanted(self.silver)

    @property
    def gold(self) -> DataFrame:
        return self.store.read("gold").select(*GOLD_COLUMNS)

    @property
    def serving(self) -> DataFrame:
        return self.store.read("serving").select(*GOLD_COLUMNS)

    def newest_event_ts(self) -> Column:
        return self.silver.agg(F.max("event_ts")).scalar()

    def newest_landing(self) -> Column:
        """The greatest landed_at over all deliveries, rejected ones included, from the logs of batch and stream."""
        batch, stream = (self.store.read_or_empty(log, LANDINGS).select("newest_landed_at") for log in ("load_log", "progress"))
        return batch.union(stream).agg(F.max("newest_landed_at")).scalar()
