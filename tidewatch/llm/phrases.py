"""Collocations: phrases whose words occur together far more often than apart.

Every word occurrence gives one window: the word and those that follow it, as
many as the longest phrase has, padded with nulls where the piece of text
ends.  Only these windows are counted.  A shorter phrase's count is the total
of the windows that begin with it.  Windows with the same beginning are
shuffled to the same task, which adds up the phrases one word shorter; a ROLLUP
sums the shorter ones.

Most windows of a text are rare, so their counts are its largest shuffle.
Tasks count windows in Arrow batches first, up to a bounded number of
different ones at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.stored import stored

LONGEST = 3
LEAST_COUNT = 10
ABSORBED_PERCENT = 50
PER_SCOPE = 2000

#: Characters that end a piece of text, and those that part words within one.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_GAPS = b" \t"

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)
_ENDS_PIECE = np.isin(_BYTES, list(PIECE_ENDS))
_IN_WORD = ~np.isin(_BYTES, list(PIECE_ENDS + WORD_GAPS))
_SLICE_BYTES = 1 << 22
_MOST_HELD = 2_000_000


def _windows(scope: pa.Array, text: pa.Array, longest: int) -> pa.Table:
    """One row for each word of the texts: (scope, window), the window's words joined by blanks, which no word has."""
    offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1]
    body = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    bounds = np.zeros(len(body) + 1, bool)  # where a text begins
    bounds[offsets - offsets[0]] = True
    word = np.concatenate([[False], _IN_WORD[body], [False]])
    begin = np.flatnonzero(word[1:-1] & (~word[:-2] | bounds[:-1]))
    end = np.flatnonzero(word[1:-1] & (~word[2:] | bounds[1:])) + 1
    letters = np.concatenate([[0], np.cumsum(end - begin)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(begin), pa.py_buffer(letters), pa.py_buffer(_LOWER[body[word[1:-1]]]))
    doc = np.searchsorted(offsets[1:] - offsets[0], begin, "right")
    piece = np.cumsum(_ENDS_PIECE[body])[begin] if len(begin) else begin

    following = [words]
    for ahead in range(1, longest):
        same = np.zeros(len(begin), bool)
        same[:-ahead] = (doc[ahead:] == doc[:-ahead]) & (piece[ahead:] == piece[:-ahead])
        at = np.arange(ahead, len(begin) + ahead)
        following.append(words.take(pa.array(np.where(same, at, 0), mask=~same)))
    return pa.table({"scope": scope.take(pa.array(doc)),
                     "window": pc.binary_join_element_wise(*following, " ", null_handling="skip")})


def _counted(longest: int):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held = ["scope", "window"], []

        def merged() -> pa.Table:
            return pa.concat_tables(held).group_by(keys).aggregate([("count", "sum")]).rename_columns([*keys, "count"])

        def in_order(table: pa.Table) -> Iterator[pa.RecordBatch]:
            # Neighbours that begin alike compress well in the shuffle.
            yield from table.sort_by("window").to_batches(max_chunksize=100_000)

        for batch in batches:
            scope, text = (pc.fill_null(batch.column(i), other) for i, other in ((0, "und"), (1, "")))
            ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(text):
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _SLICE_BYTES, "right")))
                windows = _windows(scope.slice(at, to - at), text.slice(at, to - at), longest)
                held.append(windows.group_by(keys).aggregate([([], "count_all")]).rename_columns([*keys, "count"]))
                at = to
                if sum(map(len, held)) > _MOST_HELD:
                    held = [merged()]
                    if len(held[0]) > _MOST_HELD // 2:
                        yield from in_order(held.pop())
        if held:
            yield from in_order(merged())

    return count


def phrase_counts(docs: DataFrame, text: str = "text", scope: str = "lang", longest: int = LONGEST,
                  least: int = LEAST_COUNT) -> DataFrame:
    """(scope, phrase, count): phrases of up to `longest` words, at least two, that occur `least` times or more.

    An empty `phrase` carries the number of all word occurrences of its scope.
    """
    head = F.substring_index("window", " ", longest - 1)
    windows = (docs.select(F.col(scope).cast("string").alias("scope"), F.col(text).alias("text"))
               .mapInArrow(_counted(longest), "scope string, window string, count long")
               .repartition("scope", head)
               # Both uses below read one shuffle, as nothing of theirs is pushed below this count.
               .observe(f"windows_{uuid.uuid4().hex[:12]}", F.max(F.length("window")).alias("longest"), F.sum("count").alias("words"))
               .withColumn("head", head))
    total = F.sum("count").alias("count")
    whole = (windows.groupBy("scope", "head", "window").agg(total)
             .where((F.col("count") >= least) & (F.size(F.split("window", " ")) == longest))
             .select("scope", F.col("window").alias("phrase"), "count"))

    # Heads are complete where they are.  Rare ones only add to the words that they begin with.
    words = F.split("head", " ")
    first = [f"_{i}" for i in range(longest - 2)]
    heads = (windows.groupBy("scope", "head").agg(total)
             .select("scope", *[F.get(words, F.lit(i)).alias(c) for i, c in enumerate(first)], "count",
                     F.when((F.size(words) == longest - 1) & (F.col("count") >= least), F.col("head")).alias("head"))
             .groupBy("scope", *first, "head").agg(total))
    dropped = F.round(F.log2(F.grouping_id() + 1)).cast("int")  # columns that a total isn't grouped by
    begins = F.slice(F.array(F.lit(""), *first), 2, longest - 1 - F.col("dropped"))
    shorter = (heads.rollup("scope", *first, "head").agg(total, dropped.alias("dropped")).where(F.col("dropped") < longest)
               .select("scope", F.when(F.col("dropped") == 0, F.col("head"))
                       .when(~F.exists(begins, lambda word: word.isNull()), F.array_join(begins, " ")).alias("phrase"), "count")
               .where((F.col("count") >= least) | (F.col("phrase") == "")).where("phrase is not null"))
    return whole.union(shorter)


def collocations(docs: DataFrame, text: str = "text", scope: str = "lang", longest: int = LONGEST,
                 least: int = LEAST_COUNT, absorbed_percent: int = ABSORBED_PERCENT, best: int = PER_SCOPE) -> DataFrame:
    """(scope, rank, phrase, a, l, r, n, score): each scope's best phrases of two words or more.

    `a` counts the phrase and `l` and `r` its two parts, at the cut that scores
    lowest (of equal ones, the first).  The score is a * a / (l * r) in
    millionths, rounded down.  A phrase is left out if `absorbed_percent` of
    its occurrences or more lie in one longer phrase.  `n` counts all words.

    Rows with a null scope form the scope `und`.  A null text is empty, repeated
    rows count each time, and other columns of `docs` don't matter.
    """
    counted = stored(phrase_counts(docs, text, scope, longest, least), "phrases").withColumn(
        "words", F.when(F.col("phrase") == "", F.array().cast("array<string>")).otherwise(F.split("phrase", " ")))
    known = counted.where(F.size("words") > 0)
    candidates = known.where(F.size("words") > 1)
    parts = known.select("scope", "phrase", "count")

    size = F.size("words")
    cuts = candidates.select("scope", "phrase", F.col("count").alias("a"), "words",
                             F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "scope", "phrase", "a", "cut", F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, size), " ").alias("rest"))
    scored = (cuts.join(parts.select("scope", F.col("phrase").alias("first"), F.col("count").alias("l")), ["scope", "first"])
              .join(parts.select("scope", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["scope", "rest"])
              .withColumn("score", F.expr("(1000000bd * cast(a as decimal(16)) * cast(a as decimal(16))) "
                                          "div (cast(l as decimal(16)) * cast(r as decimal(16)))"))
              .groupBy("scope", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("_cut"))
              .select("scope", "phrase", "_cut.*"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda at: F.array_join(F.slice("words", at, length), " "))))
    longer = (candidates.where(size > 2).select("scope", F.explode(inner).alias("phrase"), "count")
              .groupBy("scope", "phrase").agg(F.max("count").alias("_within")))
    kept = scored.join(longer, ["scope", "phrase"], "left").where(
        F.col("_within").isNull() | (100 * F.col("_within") < absorbed_percent * F.col("a")))

    order = Window.partitionBy("scope").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    words = counted.where(F.size("words") == 0).select("scope", F.col("count").alias("n"))
    return ranked.join(words, "scope").select("scope", "rank", "phrase", "a", "l", "r", "n", "score")
