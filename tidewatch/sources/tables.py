"""Stored layers: where they live, how they are written and how readers find them.

Tables live under the session's checkpoint folder (`spark.checkpoint.dir`),
the shared folder a cluster names for durable intermediate data, in one
subfolder per input so layers built from different inputs never mix.  Each
layer is an external Parquet table registered in the session catalog with a
description.

* Bronze is append-only; the stream keeps it in few large pieces (see `streaming.batchlog`).
* Every other table is replaced in copies.  A write goes to a new folder, and
  one small file then names the folders that make up the table.  Readers see
  the table before or after a write, never part of one, and a write that stops
  half way changes nothing.
* Silver, Gold and Serving are partitioned by event time (hour by default, or
  minute).  A refresh writes only the partitions it touched and points to the
  old folders for the rest.
* Superseded copies stay for their readers until `clean_up`.

A table has one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.schemas import GOLD_COLUMNS
from tidewatch.sources import files

# Time-partition label formats: one partition per event hour, or per minute for
# inputs so dense that an hour is too much to rewrite at once.
HOURLY = "yyyy-MM-dd-HH"
PER_MINUTE = "yyyy-MM-dd-HH-mm"
TIME_PART = "time_part"
UNTIMED = "untimed"  # the partition of events without a time
COMPRESSION = "zstd"  # refreshes rewrite whole partitions, so their size counts each time
OPEN_PARTITIONS = 32  # written at once by a task; Spark gives a task no more files than that to read, by its defaults

DESCRIPTIONS = {
    "bronze": "Append-only landing table: one row per landed channel delivery, payload parsed unchanged.",
    "silver": "Typed request events, heartbeats dropped, latest landed copy of each event id.",
    "gold": "Per service and event-time minute: requests, errors, error rate and exact P95 latency.",
    "serving": "Copy of Gold laid out by service and minute for dashboard and metric reads.",
    "latency_counts": "Requests and errors per service, minute and latency, for exact percentiles over any span.",
    "rejected": "Channel deliveries that could not be landed, with the reason.",
    "incidents": "Runs of consecutive degraded minutes per service.",
}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for durable intermediate data."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new folder under the shared folder and read back, for jobs that scan it more than once."""
    path = os.path.join(shared_root(df.sparkSession), "tidewatch", "work", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _partitions_unsorted(spark: SparkSession) -> Iterator[None]:
    """Within it, tasks write several partitions side by side instead of sorting all their rows by partition first.

    The sort would hold a task's whole input in memory, or spill it.  A task
    with more than OPEN_PARTITIONS partitions still sorts the rest of its rows.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class TableStore:
    """The layer tables of one input, under one root folder."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "tw", time_part: str = HOURLY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.time_part_format = time_part
        self._known: dict[tuple[str, str], dict] = {}   # states read so far; a state never changes
        self._own: dict[str, dict[str, set[str]]] = {}  # folders that this object wrote, by table and copy
        self._own_states: set[tuple[str, str]] = set()

    @classmethod
    def for_input(cls, spark: SparkSession, input_folder: str, fresh: bool = False,
                  time_part: str = HOURLY) -> "TableStore":
        """The store for one input folder; `fresh` gives a new, empty one for this run."""
        key = hashlib.sha1(os.path.abspath(input_folder).encode()).hexdigest()[:12]
        if fresh:
            key = f"{key}_{uuid.uuid4().hex[:8]}"
        return cls(spark, os.path.join(shared_root(spark), "tidewatch", key), prefix=f"tw_{key}", time_part=time_part)

    def time_part(self, ts: Column | str) -> Column:
        """Partition label of an event time: its UTC hour (or minute) as text."""
        ts = F.col(ts) if isinstance(ts, str) else ts
        return F.coalesce(F.date_format(ts, self.time_part_format), F.lit(UNTIMED))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table_name(self, name: str) -> str:
        return f"{self.prefix}_{name}"

    def checkpoint_path(self, name: str) -> str:
        return f"{self.root}/_streams/{name}"

    # ------------------------------------------------------------ reads

    def _states(self, name: str) -> list[str]:
        """The files that say which folders make up the table, oldest first."""
        return files.children(self.spark, self.path(f"_current/{name}"))

    def _state(self, name: str, state: str) -> dict:
        """`schema`, `partition_by` and `folders` by partition label, under the table's path."""
        if (name, state) not in self._known:
            self._known[name, state] = json.loads(files.read_text(self.spark, self.path(f"_current/{name}/{state}")))
        return self._known[name, state]

    def _current(self, name: str) -> dict | None:
        states = self._states(name)
        return self._state(name, states[-1]) if states else None

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """The layer as stored now; of a partitioned one, only the partitions `parts` if given."""
        current = self._current(name)
        if current is None:
            return self.spark.read.parquet(self.path(name))
        schema, folders = T.StructType.fromJson(current["schema"]), current["folders"]
        wanted = [folders[p] for p in (folders if parts is None else set(parts) & set(folders))]
        if not wanted:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", self.path(name))
                .parquet(*[f"{self.path(name)}/{folder}" for folder in wanted]).select(*schema.names))

    def parts(self, name: str) -> list[str]:
        """Labels of the partitions that a partitioned layer has now."""
        current = self._current(name)
        return list(current["folders"]) if current else []

    def part_bytes(self, name: str, part: str) -> int:
        """Stored size of one partition that a partitioned layer has now."""
        return files.size(self.spark, f"{self.path(name)}/{self._current(name)['folders'][part]}")

    def read_or_empty(self, name: str, schema: T.StructType, parts: Iterable[str] | None = None) -> DataFrame:
        if self._current(name) is not None:
            return self.read(name, parts)
        if files.exists(self.spark, self.path(name)):
            return self.spark.read.schema(schema).parquet(self.path(name))
        return self.spark.createDataFrame([], schema)

    # ------------------------------------------------------------ writes

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a layer that batch loads keep; one that a stream keeps takes rows from it alone."""
        if self._current(name) is not None:
            raise ValueError(f"{self.path(name)} is kept by a stream")
        df.write.mode("append").parquet(self.path(name))
        self._register(name, self.path(name))

    def overwrite(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Replace the whole layer (a full rebuild); returns the new copy's folder."""
        return self._replace(name, df.hint("rebalance", partition_by) if partition_by else df, partition_by, None)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str, touched: Iterable[str],
                           rebalance: bool = True) -> str:
        """Replace exactly the `touched` partitions with the rows of `df`; those without rows go.

        Without `rebalance` each task writes the rows it has, and none are
        shuffled or sorted: for rows that already lie together by partition.
        """
        if rebalance:
            return self._replace(name, df.hint("rebalance", partition_by), partition_by, set(touched))
        with _partitions_unsorted(df.sparkSession):
            return self._replace(name, df, partition_by, set(touched))

    def _replace(self, name: str, df: DataFrame, partition_by: str | None, touched: set[str] | None) -> str:
        states = self._states(name)
        before = self._state(name, states[-1]) if states else None
        version = f"{int(states[-1].split('-')[0]) + 1 if states else 0:012d}-{uuid.uuid4().hex[:8]}"
        copy = f"version={version}"
        self._own.setdefault(name, {})[copy] = set()
        if partition_by is None:
            df.write.parquet(f"{self.path(name)}/{copy}", compression=COMPRESSION)
            folders = {"": copy}
        else:
            df.write.partitionBy(partition_by).parquet(f"{self.path(name)}/{copy}", compression=COMPRESSION)
            written = files.children(self.spark, f"{self.path(name)}/{copy}")
            folders = {part.split("=", 1)[1]: f"{copy}/{part}" for part in written}
        self._own[name][copy] = set(folders.values())
        if touched is not None and before is not None:
            folders = {part: folder for part, folder in before["folders"].items() if part not in touched} | folders
        after = {"schema": df.schema.jsonValue(), "partition_by": partition_by, "folders": folders}
        self._switch(name, version, before, after)
        return f"{self.path(name)}/{copy}"

    def _switch(self, name: str, version: str, before: dict | None, after: dict) -> None:
        """Point readers to the new copy: those of this store at once, those of the catalog by partition."""
        files.write_text(self.spark, self.path(f"_current/{name}"), version, json.dumps(after))
        self._own_states.add((name, version))
        if after["partition_by"] is None:
            self._register(name, f"{self.path(name)}/{after['folders']['']}")
        else:
            self._register_partitions(name, before, after)

    def publish_serving(self, gold: DataFrame, parts: Iterable[str] | None = None) -> str:
        """Publish Gold rows for readers, laid out by service; `parts` names the partitions that they replace."""
        laid_out = (gold.select(*GOLD_COLUMNS, self.time_part("minute_bucket").alias(TIME_PART))
                    .repartitionByRange(TIME_PART, "service", "minute_bucket")
                    .sortWithinPartitions(TIME_PART, "service", "minute_bucket"))
        return self._replace("serving", laid_out, TIME_PART, None if parts is None else set(parts))

    # ------------------------------------------------------------ clean-up

    def clean_up(self, keep_previous: int = 1) -> list[str]:
        """Remove superseded copies beyond the `keep_previous` newest ones of each table; returns their folders.

        Only folders that this store object wrote are removed, and none that a
        kept copy still points to.  A copy left by an earlier run stays.
        """
        removed = []
        for name, copies in self._own.items():
            states = self._states(name)
            kept = states[-(keep_previous + 1):]
            in_use = {folder for state in kept for folder in self._state(name, state)["folders"].values()}
            for copy in list(copies):
                gone = copies[copy] - in_use
                copies[copy] -= gone
                # A copy without folders of its own is one whose write stopped.
                for folder in gone if copies[copy] else [copy]:
                    files.remove(self.spark, f"{self.path(name)}/{folder}")
                    removed.append(f"{self.path(name)}/{folder}")
                if not copies[copy]:
                    del copies[copy]
            for state in set(states) - set(kept):
                self._known.pop((name, state), None)
                if (name, state) in self._own_states:
                    self._own_states.remove((name, state))
                    files.remove(self.spark, self.path(f"_current/{name}/{state}"))
        return removed

    # ------------------------------------------------------------ catalog

    def _register(self, name: str, location: str) -> None:
        """Point the catalog table at its data, creating it with its description."""
        table = self.table_name(name)
        if self.spark.catalog.tableExists(table):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        else:
            self.spark.catalog.createTable(table, path=location, source="parquet",
                                           description=DESCRIPTIONS.get(name))
        self.spark.catalog.refreshTable(table)

    def _register_partitions(self, name: str, before: dict | None, after: dict) -> None:
        """Point the catalog table's changed partitions to their new folders."""
        table, column = self.table_name(name), after["partition_by"]
        if before is None or before["schema"] != after["schema"] or not self.spark.catalog.tableExists(table):
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")  # an external table: its files stay
            self.spark.sql(f"CREATE TABLE {table} ({T.StructType.fromJson(after['schema']).toDDL()}) USING parquet "
                           f"PARTITIONED BY ({column}) COMMENT '{DESCRIPTIONS.get(name, '')}' LOCATION '{self.path(name)}'")
            before = {"folders": {}}
        old, new = before["folders"], after["folders"]
        added = [f"PARTITION ({column}='{part}') LOCATION '{self.path(name)}/{new[part]}'" for part in new if part not in old]
        if added:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(added)}")
        for part, folder in old.items():
            if part not in new:
                self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column}='{part}')")
            elif new[part] != folder:
                self.spark.sql(f"ALTER TABLE {table} PARTITION ({column}='{part}') SET LOCATION '{self.path(name)}/{new[part]}'")
        self.spark.catalog.refreshTable(table)

    def description(self, name: str) -> str | None:
        return self.spark.catalog.getTable(self.table_name(name)).description

    def describe(self, name: str, description: str) -> None:
        """Give a registered table a new description."""
        text = description.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"COMMENT ON TABLE {self.table_name(name)} IS '{text}'")


def read_layer(store: TableStore, name: str) -> DataFrame:
    """Scan a stored layer (bronze, silver, gold, serving, ...)."""
    return store.read(name)


def materialize_layer(store: TableStore, df: DataFrame, name: str, description: str | None = None,
                      partition_by: str | None = None) -> DataFrame:
    """Create or replace a derived layer from a query, with a description.

    Safe to rerun: a run that stops half way leaves the old layer readable.
    """
    store.overwrite(name, df, partition_by)
    if description:
        store.describe(name, description)
    return store.read(name)
