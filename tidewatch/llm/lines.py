"""Line deduplication across documents: equal lines and lines one word apart.

Two lines are one edit apart if replacing, inserting or deleting one word
turns one into the other.  Such lines meet in a deletion neighbourhood: each
line emits a hashed key for every way to leave one word out, and lines with an
equal key are compared.  A line costs as many keys as it has words, so only
lines that can have a partner emit them: one edit leaves the first or the last
half of a line unchanged, so a line must share one of its halves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.stored import stored

NEAR_WORDS = 8  # shorter lines are removed only if they are equal to an earlier one


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           near_words: int = NEAR_WORDS) -> DataFrame:
    """Remove each line that has an earlier line equal to it or, from `near_words` words on, one edit apart.

    Earlier means in a document of smaller id, or above it in the same
    document.  Lines without a word stay.  Adds `lines_removed`; every row is
    returned, also if no line is left (empty text) or the text is null.  Rows
    that repeat both id and text count as one document and keep the same lines.
    """
    docs = docs.drop("lines_removed").withColumn("_doc", F.xxhash64(doc_id, text))
    lines = docs.select(F.col(doc_id).alias("doc_id"), "_doc", F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    place = F.struct("doc_id", "_doc", "line_no")
    seen = stored(lines.where(F.trim("line") != "").select(
        "doc_id", "_doc", "line_no", F.xxhash64("line").alias("line_id"),
        _with_words("line", lambda w: F.when(F.size(w) >= near_words, _halves(w))).alias("halves")), "lines")
    first = seen.groupBy("line_id").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"))

    near = _one_edit_after_another(lines, seen, first).withColumn("near", F.lit(True))
    # Stored, so that the join below stands alone and Spark can split a very common line over several tasks.
    repeated = stored(first.join(near, "line_id", "left").where("times > 1 or near")
                      .select("line_id", "first", F.coalesce("near", F.lit(False)).alias("near")), "repeated-lines")
    removed = (seen.drop("halves").join(repeated, "line_id").where(F.col("near") | (F.col("first") != place))
               .groupBy("_doc").agg(F.collect_set("line_no").alias("_removed")))

    def rest(line: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(line) - 1), F.col("_removed"))
        return F.array_join(F.transform(kept, lambda i: line[i]), "\n")

    cleaned = F.transform(F.array(F.split(text, "\n")), rest)[0]
    return (docs.join(removed, "_doc", "left")
            .withColumn(text, F.when(F.col("_removed").isNull(), F.col(text)).otherwise(cleaned))
            .withColumn("lines_removed", F.coalesce(F.array_size("_removed"), F.lit(0))).drop("_doc", "_removed"))


def _with_words(line: Column | str, result) -> Column:
    """`result(words)`, with the line split once."""
    return F.transform(F.array(F.split(line, " ")), result)[0]


def _halves(words: Column) -> Column:
    """Hashes of the halves that a line shares with any line one edit apart.

    Both lines cut at half the shorter one's length, which is this line's or
    one less.
    """
    n, keys = F.size(words), []
    for shorter in (n, n - 1):
        front = F.floor(shorter / 2).cast("int")
        back = shorter - front
        keys += [F.xxhash64(F.lit("front"), front, F.slice(words, F.lit(1), front)),
                 F.xxhash64(F.lit("back"), back, F.slice(words, n - back + 1, back))]
    return F.array_distinct(F.array(*keys))


def _one_edit_after_another(lines: DataFrame, seen: DataFrame, first: DataFrame) -> DataFrame:
    """line_id of each different line that has an earlier one an edit apart."""
    halves = seen.where("halves is not null").select("line_id", F.explode("halves").alias("half"))
    shared = stored(halves.groupBy("half").agg(F.min("line_id").alias("a"), F.max("line_id").alias("b"))
                    .where("a <> b").select("half"), "halves")
    wanted = (halves.join(shared, "half", "left_semi").select("line_id").distinct().join(first, "line_id")
              .select("line_id", "first._doc", "first.line_no"))
    # Numbered in order of first appearance, so the smaller number is the earlier line.
    near = stored(lines.join(wanted, ["_doc", "line_no"]).select("doc_id", "_doc", "line_no", "line_id", "line")
                  .orderBy("doc_id", "_doc", "line_no").select(
                      F.monotonically_increasing_id().alias("number"), "line_id", F.split("line", " ").alias("words")),
                  "near-lines")

    replaced = near.select("number", F.explode(_without_each_in_place(F.col("words"))).alias("key"))
    earliest = replaced.groupBy("key").agg(F.min("number").alias("earlier"), F.max("number").alias("last")).where(
        "earlier < last").select("key", "earlier")
    pairs = replaced.join(earliest, "key").where("earlier < number").select("earlier", F.col("number").alias("later"))

    longer = near.select(F.col("number").alias("longer"), F.explode(_without_each(F.col("words"))).alias("key"))
    whole = near.select(F.col("number").alias("shorter"), _bag(F.transform("words", lambda w: F.xxhash64(w)),
                                                               F.size("words")).alias("key"))
    inserted = longer.join(whole, "key").where("longer <> shorter").select(
        F.least("longer", "shorter").alias("earlier"), F.greatest("longer", "shorter").alias("later"))

    texts = lambda name: near.select(F.col("number").alias(name), F.col("words").alias(f"{name}_words"),
                                     F.col("line_id").alias(f"{name}_id"))
    return (pairs.union(inserted).distinct().join(texts("earlier"), "earlier").join(texts("later"), "later")
            .where(within_one_edit(F.col("earlier_words"), F.col("later_words")))
            .select(F.col("later_id").alias("line_id")).distinct())


def _bag(hashes: Column, length: Column) -> Column:
    """One key for the words in any order, from which a word can be taken out again by the same operation."""
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b)).bitwiseXOR(F.xxhash64(length))


def _without_each_in_place(words: Column) -> Column:
    """A key for each word left out; lines share one if they differ at most in the word at that place."""
    def keys(hashes: Column) -> Column:
        return F.transform(F.array(_bag(hashes, F.size(hashes))), lambda every: F.transform(
            hashes, lambda h, i: F.xxhash64(i, every.bitwiseXOR(h))))[0]

    return F.transform(F.array(F.transform(words, lambda w, i: F.xxhash64(w, i))), keys)[0]


def _without_each(words: Column) -> Column:
    """The key that the line would have without each of its words, whatever their order."""
    def keys(hashes: Column) -> Column:
        return F.transform(F.array(_bag(hashes, F.size(hashes) - 1)), lambda every: F.array_distinct(F.transform(
            hashes, lambda h: every.bitwiseXOR(h))))[0]

    return F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), keys)[0]


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether the word arrays are equal but for one word replaced, inserted or deleted."""
    def common(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda p, q: F.coalesce(p == q, F.lit(False))), False)
        return F.when(differs == 0, F.size(x).cast("long")).otherwise(differs - 1)

    longest = F.greatest(F.size(a), F.size(b))
    return ((F.abs(F.size(a) - F.size(b)) <= 1)
            & (common(a, b) + common(F.reverse(a), F.reverse(b)) >= longest - 1))
