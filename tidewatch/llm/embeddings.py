"""Near-duplicate vectors by cosine, found through an exact subspace join.

For unit vectors a least cosine is a largest squared distance.  Vectors are
turned by a random rotation, which spreads that distance evenly over their
coordinates, and cut into blocks.  If two vectors are near, at least one
block holds no more than its proportional share of the distance, so joining
each block within its share finds every near pair; full vectors are then
compared in double precision.

Each block's join is cut into cells as wide as the range along the block's
first coordinate, and near blocks lie in the same or in neighbouring cells.
Cells are cut into tiles of bounded size and pairs of tiles are the tasks, so
neither a crowded cell nor a large group of copies ends up in one task.
Tasks return link counts and a spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.components import connected_components
from tidewatch.llm.stored import stored

LEAST_COSINE = 0.9
BLOCKS = 4
TILE = 16384
_CHUNK = 128
_LINKS = "a long, b long, links long"
_SLACK = 1e-4  # of single precision, for the search in blocks only


class Subspaces:
    """A seeded rotation, the blocks of its coordinates and each block's share of the squared distance."""

    def __init__(self, size: int, least_cosine: float):
        self.size, self.least_cosine = size, least_cosine
        self.turn = np.linalg.qr(np.random.default_rng(0).standard_normal((size, size)))[0]
        self.blocks = [b for b in np.array_split(np.arange(size), min(BLOCKS, size)) if len(b)]
        self.shares = np.array([2 * (1 - least_cosine) * len(b) / size for b in self.blocks])

    def units(self, vectors: Iterable) -> np.ndarray:
        rows = np.array(list(vectors), np.float64).reshape(-1, self.size)
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of tiny and huge values in range
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    def cells(self, units: np.ndarray) -> np.ndarray:
        """Each vector's cell in each block."""
        first = units @ self.turn[:, [b[0] for b in self.blocks]]
        return np.floor(first / (np.sqrt(self.shares) + _SLACK)).astype(np.int64)


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                           least_cosine: float = LEAST_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    `n_links` counts the other rows with a cosine of at least `least_cosine`,
    `component_id` is the smallest id reachable over such links, and a row is
    kept if that is its own.  A vector that is null, zero, or holds nulls or
    non-finite numbers links with nothing.  Only vectors of one length can
    link, so each length that occurs is searched by itself.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = rows.where(finite & F.exists("embedding", lambda x: x != 0))
    distinct = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
                      .withColumn("size", F.size("embedding")), "vectors")
    searches = []
    for (size,) in distinct.select("size").distinct().orderBy("size").collect():
        spaces = Subspaces(size, least_cosine)
        searches.append(_tile_pairs(distinct.where(F.col("size") == size), spaces)
                        .groupBy("block", "cell", "tile", "next_cell", "next_tile").applyInPandas(_links_within(spaces), _LINKS))
    if not searches:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    found = stored(reduce(DataFrame.union, searches), "vector-links")
    groups = connected_components(found.where("b is not null"))
    counts = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    labels = (distinct.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select(F.xxhash64("embedding").alias("key"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "id").alias("component")))
    key = F.when(finite & F.exists("embedding", lambda x: x != 0), F.xxhash64("embedding"))
    return (rows.select("vec_id", key.alias("key")).join(labels, "key", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _tile_pairs(distinct: DataFrame, spaces: Subspaces) -> DataFrame:
    """Every vector once for each pair of tiles that it takes part in; `side` says on which side."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = spaces.cells(spaces.units(batch["embedding"]))
            yield pd.DataFrame({"block": np.tile(np.arange(cells.shape[1]), len(cells)), "cell": cells.ravel()})

    # A coordinate of a unit vector lies between -1 and 1, so there are only a few cells.
    tiles = {(r["block"], r["cell"]): -(-r["count"] // TILE)
             for r in distinct.select("embedding").mapInPandas(count, "block int, cell long").groupBy("block", "cell")
             .count().collect()}

    def deal(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = spaces.cells(spaces.units(batch["embedding"]))
            spread = pd.util.hash_array(batch["id"].to_numpy())
            for block in range(cells.shape[1]):
                for cell in np.unique(cells[:, block]).tolist():
                    inside = batch[cells[:, block] == cell]
                    own = (spread[cells[:, block] == cell] % tiles[block, cell]).astype(np.int64)
                    for other in range(tiles[block, cell]):
                        yield inside.assign(block=block, cell=cell, tile=np.minimum(own, other), next_cell=cell,
                                            next_tile=np.maximum(own, other), side=np.sign(own - other))
                    for other in range(tiles.get((block, cell + 1), 0)):
                        yield inside.assign(block=block, cell=cell, tile=own, next_cell=cell + 1, next_tile=other, side=-1)
                    for other in range(tiles.get((block, cell - 1), 0)):
                        yield inside.assign(block=block, cell=cell - 1, tile=other, next_cell=cell, next_tile=own, side=1)

    kind = distinct.schema["embedding"].dataType.simpleString()
    return distinct.select("id", "copies", "embedding").mapInPandas(
        deal, f"id long, copies long, embedding {kind}, block int, cell long, tile long, next_cell long, "
              "next_tile long, side int")


def _links_within(spaces: Subspaces):
    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block = int(key[0])
        units = spaces.units(rows["embedding"])
        turned = units @ spaces.turn
        part = turned[:, spaces.blocks[block]]
        norms, one = (part ** 2).sum(axis=1, keepdims=True), np.ones((len(rows), 1))
        # Products of these rows are squared distances.
        row, column = (np.hstack(x).astype(np.float32) for x in ((-2 * part, norms, one), (part, one, norms)))
        side, ids, copies = (rows[c].to_numpy() for c in ("side", "id", "copies"))
        same = key[1:3] == key[3:5]
        left = np.arange(len(rows)) if same else np.flatnonzero(side < 0)
        right = left if same else np.flatnonzero(side > 0)
        links, edges = np.zeros(len(rows), np.int64), []
        columns, reach = np.ascontiguousarray(column[right].T), np.float32(spaces.shares[block] + _SLACK)
        for at in range(0, len(left), _CHUNK):
            some = left[at:at + _CHUNK]
            i, j = np.divmod(np.flatnonzero(row[some] @ columns <= reach), len(right))
            i, j = some[i], right[j]
            if same:
                i, j = i[i < j], j[i < j]
            near = _verified(spaces, units, turned, i, j, block)
            i, j = i[near], j[near]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            if len(i):
                edges.append(spanning_links(i, j, len(rows)))
        a, b = (np.concatenate([e[k] for e in edges]) if edges else np.zeros(0, int) for k in (0, 1))
        linked = np.flatnonzero(links)
        return pd.DataFrame({"a": np.concatenate([ids[linked], ids[a]]),
                             "b": pd.array([*[None] * len(linked), *ids[b].tolist()], "Int64"),
                             "links": np.concatenate([links[linked], np.zeros(len(a), np.int64)])})

    return search


def _verified(spaces: Subspaces, units: np.ndarray, turned: np.ndarray, i: np.ndarray, j: np.ndarray,
              block: int) -> np.ndarray:
    """Which pairs are near enough and have `block` as their first block within its share, so each is counted once."""
    good = np.zeros(len(i), bool)
    for at in range(0, len(i), 1 << 15):
        p, q = i[at:at + (1 << 15)], j[at:at + (1 << 15)]
        near = np.einsum("ij,ij->i", units[p], units[q]) >= spaces.least_cosine
        p, q = p[near], q[near]
        squares = (turned[p] - turned[q]) ** 2
        within = np.array([squares[:, b].sum(axis=1) for b in spaces.blocks]) <= spaces.shares[:, None] + _SLACK / 10
        near[near] = within.argmax(axis=0) == block
        good[at:at + (1 << 15)] = near
    return good


def spanning_links(i: np.ndarray, j: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest of its component, for the components that the pairs (i, j) form."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[i], label[j])
        after = label.copy()
        np.minimum.at(after, i, low)
        np.minimum.at(after, j, low)
        after = after[after]
        if np.array_equal(after, label):
            break
        label = after
    moved = np.flatnonzero(label != np.arange(size))
    return moved, label[moved]
