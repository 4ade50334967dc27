"""Near-duplicate documents by SimHash, searched with Golay-code keys.

A fingerprint is the bitwise majority of the hashes of a text's word
shingles; texts whose fingerprints differ in at most 3 bits are linked.

Finding such pairs without comparing all of them: the 64 bits are cut into
three segments.  Three errors over three segments either leave one segment
whole and at most one error in another, or put exactly one error in each.  A
segment with at most one error is matched through the [23, 12] Golay code,
in which every word lies within 3 bits of exactly one codeword: one side
stores the index of its nearest codeword, the other side probes the indices
of all codewords within 4 bits (1 or 6 of them), which must include it.  Keys
combine a whole segment with such an index, or two indices with half of the
third segment, so they have over 30 bits and stay selective on large corpora.
Pairs that meet under a key are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.components import connected_components
from tidewatch.llm.stored import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

_CHUNK = 1 << 16
_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)

_GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code
_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text, 0 if it has no word.

    A to Z count as lower case; words are separated by ASCII white space.  A
    text of fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], stops[:-1] + 1))[: len(words) - size + 1]
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter((hashed(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), stops[size - 1:].tolist())),
                         np.uint64, len(starts))
    counts = np.zeros(2048, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        lanes = hashes[at:at + _CHUNK].view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += np.bincount(lanes.ravel(), minlength=2048)
    ones = (counts.reshape(8, 256) @ _BYTE_BITS).ravel()
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "simhash",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the SimHash of `text` as a (signed) long; a null text counts as empty."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(name, hashed(F.col(text).cast("binary")))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, simhash, component_id) for every row: the smallest id reachable over near-duplicate links.

    Texts without words share fingerprint 0 and link like any other.  Repeated
    rows and ids give one result row each; a null id never becomes a
    component's id unless its group has no other.
    """
    prints = stored(with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                     shingle_words=shingle_words).select("doc_id", "simhash"), "simhash")
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_pairs(distinct, "simhash"))
    named = (distinct.hint("merge").join(groups.withColumnRenamed("node", "simhash"), "simhash", "left")
             .select("simhash", "first_id", F.coalesce("component", "simhash").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.hint("merge").join(smallest, "component").select("simhash", "component_id")
    return prints.hint("merge").join(labels, "simhash").select("doc_id", "simhash", "component_id")


def near_pairs(prints: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints in `column` that differ in at most MAX_BITS bits.

    A fingerprint has about 90 keys, which Spark's size estimates don't know
    of: left alone, it broadcasts the keys of any table of a few MB.
    """
    prints = prints.select(column)
    kept = prints.mapInArrow(_keys(False), "key long, print long").withColumnRenamed("print", "a")
    probes = prints.mapInArrow(_keys(True), "key long, print long").withColumnRenamed("print", "b")
    return (kept.hint("merge").join(probes, (kept["key"] == probes["key"]) & (F.col("a") < F.col("b"))
                      & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
            .select("a", "b").distinct())


def _keys(probing: bool):
    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(prints), 4096):
                part = prints[at:at + 4096]
                rows, keys = search_keys(part.view(np.uint64), probing)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(part[rows])],
                                                 names=["key", "print"])

    return emit


def search_keys(prints: np.ndarray, probing: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys of fingerprints; any two within 3 bits share a key, one storing, one probing."""
    whole = [(prints >> np.uint64(a)) & np.uint64((1 << n) - 1) for a, n in _SEGMENTS]
    codes = [codeword_indices(w.astype(np.int64), probing) for w in whole]  # each (rows, 1 or 6), -1 where unused
    rows, keys = [], []

    def add(tag: int, index: np.ndarray, exact: np.ndarray) -> None:
        row, col = np.nonzero(index >= 0)
        rows.append(row)
        keys.append(np.uint64(tag << 56) | (exact[row] << np.uint64(24)) | index[row, col].astype(np.uint64))

    for x in range(3):
        for y in range(3):
            if x != y:
                add(3 * x + y, codes[y], whole[x])
    first, second = codes[0][:, :, None], codes[1][:, None, :]
    pairs = np.where((first >= 0) & (second >= 0), (first << 12) | second, -1).reshape(len(prints), -1)
    add(9, pairs, whole[2] & np.uint64(1023))
    add(10, pairs, whole[2] >> np.uint64(10))
    return np.concatenate(rows), np.concatenate(keys)


def _remainder(word: int) -> int:
    for shift in range(22, 10, -1):
        if word >> shift & 1:
            word ^= _GENERATOR << (shift - 11)
    return word


def _decoding() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and the high 11 bits, and by remainder the error patterns of up to 4 bits.

    Column 0 is the pattern of up to 3 bits; the five others, of 4 bits each,
    exist where column 0 has 3 bits.
    """
    unit = [_remainder(1 << i) for i in range(23)]
    low, high = (np.array([_xor(unit[base + i] for i in range(bits) if v >> i & 1) for v in range(1 << bits)])
                 for base, bits in ((0, 12), (12, 11)))
    patterns: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            patterns[_xor(unit[i] for i in places)].append(sum(1 << i for i in places))
    return low, high, np.array([p + [-1] * (6 - len(p)) for p in patterns])


def _xor(values: Iterable[int]) -> int:
    total = 0
    for value in values:
        total ^= value
    return total


_LOW, _HIGH, _PATTERNS = _decoding()


def codeword_indices(words: np.ndarray, within_four: bool) -> np.ndarray:
    """Golay codeword indices near 23-bit words: the nearest, or all within 4 bits (-1 fills unused places)."""
    patterns = _PATTERNS[_LOW[words & 4095] ^ _HIGH[words >> 12]]
    if not within_four:
        patterns = patterns[:, :1]
    return np.where(patterns < 0, -1, (words[:, None] ^ patterns) >> 11)
