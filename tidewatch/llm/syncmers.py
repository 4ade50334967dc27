"""Document fingerprints from closed syncmers.

A text's words are its letters here, and a k-mer is a run of `k` words.  Every
word has a hash; a run is chosen if its smallest word hash lies at one of its
ends.  That depends on the run alone, not on what surrounds it, so a passage
chooses the same runs in every text that has it.  Chosen runs thus serve as
anchors that align copied passages by position, and the smallest hashes of
them are a fingerprint of fixed size for the whole text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_WORDS = 3
SKETCH_ANCHORS = 64


def anchors(text: Column | str, run_words: int = RUN_WORDS) -> Column:
    """Array of (anchor, position): the hash and the first word's number (from 0) of each chosen run.

    Words are separated by white space.  A text of fewer words than a run has
    one anchor for all of them; a null text or one without words has none.
    """
    return _over_words(text, run_words, lambda hashes, i: F.struct(
        _run_hash(hashes, i, run_words).alias("anchor"), i.alias("position")))


def sketch(text: Column | str, run_words: int = RUN_WORDS, size: int = SKETCH_ANCHORS) -> Column:
    """The `size` smallest different anchor hashes of a text, in ascending order."""
    return F.slice(F.sort_array(F.array_distinct(
        _over_words(text, run_words, lambda hashes, i: _run_hash(hashes, i, run_words)))), 1, size)


def fingerprint(of_sketch: Column | str) -> Column:
    """A sketch as text: 16 hexadecimal digits for each anchor; empty for a text without words."""
    return F.lower(F.array_join(F.transform(of_sketch, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def likeness(a: Column | str, b: Column | str, size: int = SKETCH_ANCHORS) -> Column:
    """About how much of two texts is shared, from 0 to 1, by their sketches.

    The smallest anchors of both texts together are a random sample of all
    their anchors; those in both texts estimate the overlap, given as twice
    the shared anchors over the sum of both texts' anchors.  Two texts without
    words are alike.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    both = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, 1.0).otherwise(2 * shared / (F.size(both) + shared))


def _over_words(text: Column | str, run_words: int, result) -> Column:
    """`result(hashes, i)` for each chosen run's first word i."""
    text = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")

    def chosen(hashes: Column) -> Column:
        runs = F.sequence(F.lit(0), F.size(hashes) - run_words)
        at_edge = lambda i: reduce(lambda a, b: a & b, [
            F.least(hashes[i], hashes[i + (run_words - 1)]) <= hashes[i + j] for j in range(1, run_words - 1)], F.lit(True))
        return (F.when(F.size(hashes) >= run_words, F.transform(F.filter(runs, at_edge), lambda i: result(hashes, i)))
                .when(F.size(hashes) > 0, F.transform(F.array(F.lit(0)), lambda i: result(hashes, i)))
                .otherwise(F.transform(F.filter(F.array(F.lit(0)), lambda i: i > 0), lambda i: result(hashes, i))))

    # The hashes are bound as a lambda's variable, so they are computed once for each text.
    return F.flatten(F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), chosen))


def _run_hash(hashes: Column, i: Column, run_words: int) -> Column:
    return F.xxhash64(*[F.get(hashes, i + j) for j in range(run_words)])
