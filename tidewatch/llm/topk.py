"""The highest inner products of each query vector, found exactly by a uniform threshold.

A score is a sum over lists, one for each block of coordinates.  First every
list names its own best rows, and the k-th best whole score among the named
rows becomes the query's cutoff: the true k-th best can't be lower.  A row
that reaches the cutoff must reach an equal share of it in at least one list,
so the second pass gathers only entries from that share on, drops those whose
most possible score is too low, and adds up whole scores for the rest.

Queries and rows meet in tiles of bounded size.  A tile returns at most k rows
for a query, however many rows tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.stored import stored

LISTS = 4
TILE = 8192
_CHUNK = 64
_FOUND = "query_id long, vec_id long, score long"


def highest_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's `k` best rows, ties to the smaller id.

    `vectors` has (vec_id, vector) and `queries` (query_id, vector), with
    vectors of whole numbers.  A row whose vec_id is the query's id isn't
    scored.  Vectors that are null or hold nulls take no part.  Where lengths
    differ, the coordinates that one vector lacks count as zero.  Scores beyond
    64 bits are returned as the nearest 64-bit number.
    """
    whole = F.forall("vector", lambda x: x.isNotNull())
    rows = vectors.select("vec_id", "vector").where(whole)
    asked = queries.where(whole).select("query_id", F.col("vector").alias("query"))
    row_tiles, query_tiles = (max(1, -(-df.count() // TILE)) for df in (rows, asked))
    rows = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(row_tiles)).cast("int").alias("row_tile"),
                       F.explode(F.sequence(F.lit(0), F.lit(query_tiles - 1))).alias("query_tile"))

    def in_tiles(wanted: DataFrame, search) -> DataFrame:
        dealt = wanted.select("*", F.explode(F.sequence(F.lit(0), F.lit(row_tiles - 1))).alias("row_tile"),
                              F.pmod(F.xxhash64("query_id"), F.lit(query_tiles)).cast("int").alias("query_tile"))
        found = (dealt.groupBy("row_tile", "query_tile").cogroup(rows.groupBy("row_tile", "query_tile"))
                 .applyInPandas(search, _FOUND))
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    named = in_tiles(asked.withColumn("cutoff", F.lit(None).cast("long")), lambda q, r: _best_of_lists(q, r, k))
    cutoffs = stored(named.where(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff")), "cutoffs")
    return in_tiles(asked.join(cutoffs, "query_id", "left"), lambda q, r: _at_least_cutoff(q, r, k)).select(
        "query_id", "rank", "vec_id", "score")


def _matrices(queries: pd.DataFrame, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Both sides as matrices of one width, in a type that holds every sum of products exactly."""
    width = max((len(v) for side in (queries["query"], rows["vector"]) for v in side), default=0)
    sides, largest = [], 1.0
    for side in (queries["query"], rows["vector"]):
        matrix = np.zeros((len(side), max(width, 1)), np.int64)
        for i, vector in enumerate(side):
            matrix[i, :len(vector)] = vector
        sides.append(matrix)
        largest *= np.abs(matrix.astype(np.float64)).max(initial=1.0)
    kind = np.float64 if largest * max(width, 1) < 2 ** 53 else object  # object: Python's unbounded integers
    return sides[0].astype(kind), sides[1].astype(kind)


def _chunks(queries: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, list[np.ndarray], np.ndarray]]:
    """For some queries at a time: their rows, one matrix of partial scores for each list, and what may be scored."""
    left, right = _matrices(queries, rows)
    lists = [b for b in np.array_split(np.arange(left.shape[1]), LISTS) if len(b)]
    ids = rows["vec_id"].to_numpy()
    for at in range(0, len(queries), _CHUNK):
        some = queries.iloc[at:at + _CHUNK]
        yield (some, [left[at:at + _CHUNK, b] @ right[:, b].T for b in lists],
               some["query_id"].to_numpy()[:, None] != ids[None, :])


def _best(some: pd.DataFrame, rows: pd.DataFrame, scores: np.ndarray, candidates: np.ndarray, k: int) -> pd.DataFrame:
    """The k best of the candidates for each query."""
    query, row = np.nonzero(candidates)
    found = pd.DataFrame({"query_id": some["query_id"].to_numpy()[query], "vec_id": rows["vec_id"].to_numpy()[row],
                          "score": np.clip(scores[query, row], -2 ** 63, 2 ** 63 - 1024 if scores.dtype != object
                                           else 2 ** 63 - 1).astype(np.int64)})
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


def _joined(parts: list[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def _best_of_lists(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Whole scores of the rows that lead some list."""
    found = []
    for some, partial, allowed in _chunks(queries, rows) if len(rows) else ():
        leads = np.zeros(allowed.shape, bool)
        for part in partial:
            # One more than k, as the query's own row may lead.
            top = np.argpartition(part, max(len(rows) - k - 1, 0), axis=1)[:, -k - 1:]
            np.put_along_axis(leads, top, True, axis=1)
        found.append(_best(some, rows, sum(partial), leads & allowed, k))
    return _joined(found)


def _at_least_cutoff(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Rows whose score reaches the query's cutoff; every row if it has none."""
    found = []
    for some, partial, allowed in _chunks(queries, rows) if len(rows) else ():
        cutoff = np.array([-np.inf if pd.isna(c) else int(c) for c in some["cutoff"]], object)[:, None]
        if partial[0].dtype != object:
            cutoff = cutoff.astype(np.float64)
        reaches = [part * len(partial) >= cutoff for part in partial]
        # A list below its share adds less than that share.
        most = sum(np.where(reach, part * len(partial), cutoff) for reach, part in zip(reaches, partial))
        candidates = np.logical_or.reduce(reaches) & (most >= cutoff * len(partial)).astype(bool) & allowed
        scores = sum(partial)
        found.append(_best(some, rows, scores, candidates & (scores >= cutoff).astype(bool), k))
    return _joined(found)
