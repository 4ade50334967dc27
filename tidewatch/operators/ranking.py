"""Ranking within groups without a per-group window.

A window partitioned by the group key sorts each group in one task, so a
group holding a large share of the rows becomes one long task.  Here the
rows are range-partitioned and sorted on (group, order) across the cluster;
a hot group simply spans several partitions.  Each row's position inside its
partition plus the number of rows of its group in earlier partitions gives
its rank; the offsets come from one small aggregate (partitions x groups).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add `name`: 1..n within each group of `keys` following `order` (NULL keys form a group).

    Rows tied on every ordering column get distinct ranks in an unspecified
    order, as with row_number.  The ordered rows are checkpointed so the
    partition positions stay fixed for both uses below.
    """
    keys = list(keys)
    sort = [F.col(k).asc_nulls_last() for k in keys] + list(order)
    tagged = (df.repartitionByRange(*sort).sortWithinPartitions(*sort)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    spans = tagged.groupBy("_part", *keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    on = [tagged["_part"] == spans["_part"]] + [tagged[k].eqNullSafe(spans[k]) for k in keys]
    return (tagged.join(spans, on)
            .select(tagged["*"], (spans["_offset"] + tagged["_pos"] - spans["_first"] + 1).cast("int").alias(name))
            .drop("_part", "_pos"))
