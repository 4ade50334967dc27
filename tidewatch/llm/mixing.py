"""Mixing a corpus to target weights by raking, then sampling.

Documents are counted in cells of equal source, language and topic.  Starting
from the cells' tokens, weights are scaled to meet the targets of one column
after another, again and again, until they meet all of them (iterative
proportional fitting).  A document's chance to be drawn is its cell's fitted
tokens over its actual ones.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.sharding import unit_hash
from tidewatch.llm.stored import stored

TOPICS = 8
WORD_BUCKETS = 64

#: Exponents under 1 lift what is rare: a share s is aimed at in proportion to s ** exponent.
TARGETS = {"source": 0.7, "lang": 0.7, "topic": 0.8}
KEEP = 0.5  # share of all tokens to draw
SWEEPS, TOLERANCE = 12, 0.002


def with_topic(docs: DataFrame, text: str = "text", topics: int = TOPICS) -> DataFrame:
    """Replace `text` by `tokens` (its words) and `topic`, a cluster of texts with a similar vocabulary.

    Clusters are fitted on all rows.  Texts without words (or null) share a topic.
    """
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), lambda w: w != "")
    counted = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=WORD_BUCKETS).transform(
        docs.drop("tokens", "topic", "_words", "_counts", "_vector").withColumn("_words", words))
    vectors = stored(Normalizer(inputCol="_counts", outputCol="_vector").transform(counted)
                     .withColumn("tokens", F.size("_words").cast("long")).drop(text, "_words", "_counts"), "topics")
    if vectors.isEmpty():
        return vectors.drop("_vector").withColumn("topic", F.lit(0))
    model = KMeans(k=topics, featuresCol="_vector", predictionCol="topic", maxIter=8, seed=1).fit(vectors)
    return model.transform(vectors).drop("_vector")


def mixed(docs: DataFrame, targets: Mapping[str, float | Mapping[str, float]] = TARGETS, keep: float = KEEP,
          doc_id: str = "doc_id", seed: int = 0) -> DataFrame:
    """Draw documents so that their tokens meet the targets; adds `probability`, each drawn row's chance.

    `docs` has `tokens` and a column for each target.  A target is an exponent
    that flattens the column's present shares, or weights by value (values
    left out weigh nothing).  Topics are weighed within their language, as they
    rarely span several.  About `keep` of all tokens are drawn; no document is
    drawn twice, so cells that would need that are taken whole and the others
    make up for them.  Nulls are a value of their own.
    """
    docs = docs.drop("probability")
    columns = list(targets)
    cells = docs.groupBy(*columns).agg(F.sum(F.greatest("tokens", F.lit(1))).cast("double").alias("_tokens"))
    for column, target in targets.items():
        cells = _with_aim(cells, column, target)
    cells = stored(cells.withColumn("_weight", F.col("_tokens")), "cells")
    for _ in range(SWEEPS // 3):
        for _ in range(3):
            for column in columns:
                cells = cells.withColumn("_weight", F.col("_weight") * _correction(column))
        cells = stored(cells, "cells")
        gap = cells.select(F.greatest(F.lit(0.0), *[F.abs(_correction(c) - 1) for c in columns]).alias("gap"))
        if (gap.agg(F.max("gap")).first()[0] or 0) < TOLERANCE:
            break
    chances = _chances(cells, keep).select(*[F.col(c).alias(f"_of_{c}") for c in columns], "probability")
    same = F.lit(True)
    for column in columns:
        same = same & F.col(column).eqNullSafe(F.col(f"_of_{column}"))
    return (docs.join(stored(chances, "chances"), same).drop(*[f"_of_{c}" for c in columns])
            .where(unit_hash(F.lit(seed), F.lit("draw"), doc_id) < F.col("probability")))


def _scope(column: str) -> list[str]:
    return ["lang"] if column == "topic" else []


def _with_aim(cells: DataFrame, column: str, target: float | Mapping[str, float]) -> DataFrame:
    """Add the share that the column's value should have, within its scope."""
    scope = _scope(column)
    if isinstance(target, Mapping):
        weights = F.create_map(*[F.lit(x) for pair in target.items() for x in pair])
        weight: Column = F.coalesce(F.get(F.map_values(F.map_filter(weights, lambda k, _: k == F.col(column))), 0), F.lit(0.0))
    else:
        weight = F.pow(F.sum("_tokens").over(Window.partitionBy(*scope, column)), F.lit(float(target)))
    once = F.row_number().over(Window.partitionBy(*scope, column).orderBy("_tokens")) == 1
    return (cells.withColumn("_aim", weight).withColumn("_once", F.when(once, F.col("_aim")).otherwise(0.0))
            .withColumn(f"_aim_{column}", F.col("_aim") / F.sum("_once").over(Window.partitionBy(*scope)))
            .drop("_aim", "_once"))


def _correction(column: str) -> Column:
    """What a cell's weight must be multiplied by for its column's value to meet its aim."""
    scope = _scope(column)
    return F.coalesce(F.try_divide(F.col(f"_aim_{column}") * F.sum("_weight").over(Window.partitionBy(*scope)),
                                   F.sum("_weight").over(Window.partitionBy(*scope, column))), F.lit(0.0))


def _chances(cells: DataFrame, keep: float) -> DataFrame:
    """Add each cell's `probability`.

    Weights are scaled to the tokens wanted.  Cells with fewer tokens than
    their scaled weight are taken whole, which raises the scale for the rest:
    going through cells from the scarcest, the right scale is the largest found.
    """
    rising = Window.orderBy(F.try_divide("_tokens", "_weight").asc_nulls_last())
    before, after = (rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.sum("_tokens").over(Window.partitionBy()) * keep
    scale = F.try_divide(wanted - F.coalesce(F.sum("_tokens").over(before), F.lit(0.0)), F.sum("_weight").over(after))
    return cells.withColumn("_scale", scale).withColumn("probability", F.least(
        F.lit(1.0), F.max("_scale").over(Window.partitionBy()) * F.col("_weight") / F.col("_tokens")))
