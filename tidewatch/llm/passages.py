"""Repeated passages across documents, wherever they begin and end.

Copied passages rarely match line breaks, so every run of 19 successive words
is looked up.  Two windows of 20 words without inner repeats share at least 0.8
of their five-word shingles exactly when they share such a run.

To keep the tables small, successive runs around one smallest shingle form a
block.  A repeated run's smallest shingle is repeated too, so all other blocks
drop out, and equal blocks are looked up once.  No two texts are compared for
this, so a passage with very many copies or variants costs no more than others.

Edited copies of a line count whole: lines that share at least 0.8 of their
shingles also share a run of 19 words (unless they repeat shingles within), so
only lines with a repeated run are banded by MinHash and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.components import connected_components
from tidewatch.llm.stored import stored

SHINGLE_WORDS = 5
RUN_WORDS = 19
RUN_SHINGLES = RUN_WORDS - SHINGLE_WORDS + 1

SIMILARITY = 0.8
RECALL = 0.99
BAND_ROWS = 6

_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 20) - 1)


def tuned_bands(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = BAND_ROWS) -> int:
    """The fewest bands of `rows` MinHash values with which a pair at `similarity` collides this surely."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity ** rows)))


def shingle_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of all runs of five words; A to Z count as lower case."""
    words = (text or b"").lower().split()
    if len(words) < SHINGLE_WORDS:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return _rolled(hashes, SHINGLE_WORDS)


def _rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of `size` successive hashes."""
    n = len(hashes) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = (total ^ hashes[i:i + n]) * _MIX
        total ^= total >> np.uint64(29)
    return total


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """`pick` (a minimum or maximum) over each `width` successive values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = pick(values[:-step], values[step:])
        size += step
    return values


def blocks_of(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First run, number of runs, smallest shingle and hash of each block of a text."""
    if len(shingles) < RUN_SHINGLES:
        none = np.zeros(0, np.uint64)
        return none.astype(np.int64), none.astype(np.int64), none, none
    # The place in the low bits parts a shingle from its own repeats nearby.
    places = np.arange(len(shingles), dtype=np.uint64) & _PLACE
    least = _sliding(np.minimum, (shingles & ~_PLACE) | places, RUN_SHINGLES)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    sizes = np.diff(starts, append=len(least))
    smallest = shingles[starts + ((least[starts] - places[starts]) & _PLACE).astype(np.int64)]
    placed = (_rolled(shingles, RUN_SHINGLES) + _within(sizes).astype(np.uint64)) * _MIX
    return starts, sizes, smallest, np.add.reduceat(placed ^ (placed >> np.uint64(29)), starts)


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... anew for each of `sizes`."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, first_word, words, removed, first_doc_id): stretches of text that occur more than once.

    `first_word` counts from 0.  The first occurrence, by document id and
    place, has `removed` false and is listed too, with what overlaps it in its
    own document; overlapping runs of one decision are merged.  Words that are
    in stretches of both decisions go with the removed one.  `first_doc_id` is
    the smallest id among the documents that hold the first occurrences of
    what the stretch repeats.  A line that is similar to an earlier one is
    removed whole, edited words included.  Texts under 19 words and null ones have no
    stretch.  Rows that repeat both id and text count as one document.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("doc"),
                        F.col(text).cast("binary").alias("text"))
    # `least` is the smallest shingle of a block's runs.
    found = stored(texts.mapInPandas(_find, "doc_id long, doc long, start int, size int, least long, block long"), "blocks")
    # Stored first, so that Spark can split the join where a very common shingle is.
    common = stored(found.groupBy("least").count().where("count > 1").select("least"), "common")
    shared = stored(found.join(common, "least", "left_semi"), "shared")

    origins, lines = _origins(texts, shared)
    origins = stored(origins, "origins")
    repeated = shared.join(origins, "block").select(
        "doc_id", "doc", (F.col("start") + F.col("low")).alias("start"),
        (F.col("start") + F.col("high") + RUN_WORDS).alias("end"),
        ((F.col("doc") != F.col("origin_doc")) | (F.col("start") - F.col("origin_start") >= RUN_WORDS)).alias("removed"),
        F.col("origin_id").alias("first_doc_id"))
    return _merged(repeated.union(_edited_lines(lines)))


def _find(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 1024):
            part = batch.iloc[at:at + 1024]
            blocks = [blocks_of(shingle_hashes(text)) for text in part["text"]]
            start, size, least, block = map(np.concatenate, zip(*blocks))
            rows = part[["doc_id", "doc"]].iloc[np.repeat(np.arange(len(part)), [len(b[0]) for b in blocks])]
            yield rows.assign(start=start, size=size, least=least.view(np.int64), block=block.view(np.int64))


def _origins(texts: DataFrame, shared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where blocks' runs occur first, and the lines that hold a repeated run, signed.

    The first table (block, low, high, origin_id, origin_doc, origin_start) has
    runs `low` to `high` of a block; `origin_start` is where the block would
    start there.  Runs that occur once are left out.
    """
    place = F.struct("doc_id", "doc", "start")
    blocks = stored(shared.groupBy("block").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.first("size").alias("size"), F.first("least").alias("least"))
        .select("block", "first", "size", "least", (F.col("first") != F.col("last")).alias("again")), "distinct")
    # Where all blocks around a shingle are equal, so are their runs, and no other block has these.
    around = stored(blocks.groupBy("least").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("block", "first", "size", "again")).alias("b")), "around")
    whole = around.where("n = 1 and b.again").select(
        "b.block", F.col("b.first.doc_id").alias("origin_id"), F.col("b.first.doc").alias("origin_doc"),
        F.col("b.first.start").alias("origin_start"), F.lit(0).alias("low"), (F.col("b.size") - 1).alias("high"))
    mixed = blocks.join(around.where("n > 1").select("least"), "least", "left_semi")
    wanted = mixed.select("first.doc", "first.start", "size", "block", "again", F.lit(True).alias("look")).union(
        shared.select("doc", "start", "size", F.lit(0).cast("long"), F.lit(False), F.lit(False)))
    names = ("start", "size", "block", "again", "look")
    wanted = wanted.groupBy("doc").agg(F.collect_list(F.struct(*names)).alias("b")).select(
        "doc", *(F.col(f"b.{name}").alias(name) for name in names))
    read = stored(texts.join(wanted, "doc").mapInPandas(
        _runs_and_lines, "doc_id long, doc long, start int, at int, block long, again boolean, run long, "
        "words int, line long, shingles array<int>, bands array<long>"), "runs")
    runs = read.where("words = 0")
    # Stored, so that Spark can split the join where a very common run is.
    firsts = stored(runs.groupBy("run").agg(F.min(place).alias("origin"), F.max(place).alias("end"), F.max("again").alias("again"))
                    .where("again or origin <> end").select("run", "origin"), "firsts")
    parts = (runs.select("run", "block", "at").join(firsts, "run")
             .groupBy("block", F.col("origin.doc_id").alias("origin_id"), F.col("origin.doc").alias("origin_doc"),
                      (F.col("origin.start") - F.col("at")).alias("origin_start"))
             .agg(F.min("at").alias("low"), F.max("at").alias("high")))
    return parts.unionByName(whole), read.where("words > 0").select("doc_id", "doc", "start", "words", "line", "shingles", "bands")


def _runs_and_lines(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.iloc[at:at + 256]
            runs, lines = [], []
            for n, row in enumerate(part.itertuples(index=False)):
                shingles = shingle_hashes(row.text)
                look = np.asarray(row.look, bool)
                start, size = np.asarray(row.start, np.int64), np.asarray(row.size, np.int64)
                within = _within(size[look])
                places = np.repeat(start[look], size[look]) + within
                runs.append((np.full(len(places), n), places, within, np.repeat(np.asarray(row.block)[look], size[look]),
                             np.repeat(np.asarray(row.again, bool)[look], size[look]), _rolled(shingles, RUN_SHINGLES)[places]))
                for first, words in _lines_with_runs(row.text, start, size):
                    held = shingles[first:first + words - SHINGLE_WORDS + 1]
                    lines.append((n, first, words, xxhash.xxh64_intdigest(held.tobytes()) - (1 << 63), np.unique(held)))
            n, start, within, block, again, run = map(np.concatenate, zip(*runs))
            yield part[["doc_id", "doc"]].iloc[n].assign(start=start, at=within, block=block, again=again, run=run.view(np.int64),
                                                         words=0, line=0, shingles=None, bands=None)
            if lines:
                n, start, words, line, sets = zip(*lines)
                yield part[["doc_id", "doc"]].iloc[list(n)].assign(
                    start=start, at=0, block=0, again=False, run=0, words=words, line=line,
                    shingles=[s.astype(np.uint32).view(np.int32) for s in sets], bands=list(_bands(sets).view(np.int64)))


def _lines_with_runs(text: bytes, start: np.ndarray, size: np.ndarray) -> Iterator[tuple[int, int]]:
    """First word and length of each line that holds one of the runs in the given blocks."""
    counts = [len(line.split()) for line in text.split(b"\n")]
    ends = np.cumsum(counts)
    edges = np.zeros(ends[-1] + 2, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + size, -1)
    before = np.concatenate([[0], np.cumsum(np.cumsum(edges) > 0)])
    for end, words in zip(ends.tolist(), counts):
        if words >= RUN_WORDS and before[end - RUN_WORDS + 1] > before[end - words]:
            yield end - words, words


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """One key for each band of MinHash values of each set."""
    bands = tuned_bands()
    seeds = np.random.default_rng(0).integers(1, 1 << 62, bands * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shingles, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((len(sets), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
    for i, seed in enumerate(seeds):
        mixed = shingles * seed
        mixed ^= mixed >> np.uint64(32)
        keys[:, i // BAND_ROWS] = (keys[:, i // BAND_ROWS] ^ np.minimum.reduceat(mixed, starts)) * _MIX
    return keys


def _edited_lines(lines: DataFrame) -> DataFrame:
    """Lines that are similar to a different one, as stretches."""
    place = F.struct("doc_id", "doc", "start")
    distinct = stored(lines.groupBy("line").agg(F.min(place).alias("first"), F.first("shingles").alias("shingles"),
                                                F.first("bands").alias("bands")), "lines")
    groups = stored(connected_components(_similar(distinct)), "groups").withColumnRenamed("node", "line")
    groups = groups.union(groups.select("component", "component").distinct())
    firsts = stored(distinct.select("line", "first").join(groups, "line").groupBy("component").agg(F.min("first").alias("origin")), "origins")
    named = stored(groups.join(firsts, "component").select("line", "origin"), "named")
    return lines.select("doc_id", "doc", "start", "words", "line").join(named, "line").select(
        "doc_id", "doc", "start", (F.col("start") + F.col("words")).alias("end"), (~place.eqNullSafe(F.col("origin"))).alias("removed"),
        F.col("origin.doc_id").alias("first_doc_id"))


def _similar(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all lines which share a band and are similar enough.

    Each line is compared with one line of each of its bands first.  Then all
    pairs of a band are compared that these links leave unconnected.
    """
    shingles = lambda name: distinct.select(F.col("line").alias(name), F.col("shingles").alias(f"{name}_shingles"))
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    alike = common >= SIMILARITY * (F.size("a_shingles") + F.size("b_shingles") - common)
    compared = lambda pairs, name: stored(stored(pairs.distinct(), "pairs").join(shingles("a"), "a").join(shingles("b"), "b")
                                          .where(alike).select("a", "b"), name)

    keys = distinct.select("line", F.explode("bands").alias("band"))
    leaders = stored(keys.groupBy("band").agg(F.min("line").alias("a"), F.max("line").alias("z")).where("a <> z").select("band", "a"), "leaders")
    members = stored(keys.join(leaders, "band"), "members")
    links = compared(members.where("a <> line").select("a", F.col("line").alias("b")), "near")

    groups = stored(connected_components(links), "groups").withColumnRenamed("node", "line")
    members = stored(members.join(groups, "line", "left").select("band", "line", F.coalesce("component", "line").alias("group")), "grouped")
    split = stored(members.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("band"), "split")
    open_ = stored(members.join(split, "band", "left_semi"), "open")
    pairs = open_.select("band", F.col("line").alias("a"), F.col("group").alias("a_group")).join(
        open_.select("band", F.col("line").alias("b"), F.col("group").alias("b_group")), "band").where("a_group < b_group")
    return links.union(compared(pairs.select("a", "b"), "rest"))


def _merged(stretches: DataFrame) -> DataFrame:
    """One row for each stretch of overlapping or touching ones with the same decision."""
    order = Window.partitionBy("doc", "removed").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (stretches.withColumn("begins", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
            .withColumn("stretch", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc", "removed", "stretch").agg(
                F.min("doc_id").alias("doc_id"), F.min("start").alias("first_word"),
                (F.max("end") - F.min("start")).alias("words"), F.min("first_doc_id").alias("first_doc_id"))
            .select("doc_id", "first_word", "words", "removed", "first_doc_id"))
