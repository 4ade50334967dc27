"""Shards that each hold the same mixture of sources.

Rows get a seeded random order within their source.  A row's rank in it, as a
fraction of the source's size, is its place in the whole corpus, so every
stretch of the corpus holds each source in its overall proportion.  Equal
stretches are the shards.

Ranks are exact but no task sorts a whole source: rows are dealt into about
as many buckets as a bucket has rows, counts of earlier buckets are added up,
and only rows within a bucket are sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.stored import stored


def unit_hash(*columns: Column | str) -> Column:
    """A repeatable pseudo-random number from 0 (included) to 1 (not included)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def interleaved_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", source: str = "source",
                       seed: int = 0) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (gapless from 0) to every row.

    Shards' row counts differ by one at most.  Rows without a source are a
    source of their own.  An order by shard and slot mixes sources evenly
    within the shard too.  Columns of `docs` named like those added are replaced.
    """
    docs = docs.drop("shard", "slot")
    total = docs.count()
    buckets = max(1, math.isqrt(total))
    bucket = lambda place: F.least(F.floor(F.col(place) * buckets), F.lit(buckets - 1)).cast("int")

    mixed = docs.withColumn("_place", unit_hash(F.lit(seed), doc_id)).withColumn("_bucket", bucket("_place"))
    ranked = _ranked(mixed, [source], [F.col("_place"), F.col(doc_id)])
    # Each source starts at a point of its own, else the only rows of small sources would all meet midway.
    placed = stored(ranked.withColumn("_place", (F.col("_rank") + unit_hash(F.lit(seed), F.lit("start"), source))
                                      / F.col("_size"))
                    .withColumn("_bucket", bucket("_place")).drop("_rank", "_size"), "placed")
    positions = _ranked(placed, [], [F.col("_place"), F.col(source), F.col(doc_id)])
    shard = F.floor(F.col("_rank") * shards / F.lit(max(total, 1)))
    return (positions.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("_rank") - F.ceil(F.col("shard").cast("long") * total / F.lit(shards)))
            .drop("_place", "_bucket", "_rank", "_size"))


def _ranked(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Add `_rank` (from 0, by `_bucket`, then `order`) and `_size`, both within `keys`; a null key is a key."""
    grouped = rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    within = Window.partitionBy(*keys)
    earlier = within.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    spans = grouped.select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_bucket").alias("_of_bucket"),
                           F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
                           F.sum("_rows").over(within).alias("_size"))
    numbered = rows.withColumn("_row", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order)))
    same = F.col("_bucket") == F.col("_of_bucket")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return (numbered.join(spans, same).withColumn("_rank", F.col("_before") + F.col("_row") - 1)
            .drop("_row", "_before", "_of_bucket", *[f"_of_{k}" for k in keys]))
