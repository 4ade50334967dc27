"""Packing tokenized documents into fixed-length training sequences.

Documents become token pieces no longer than a sequence, and pieces are packed
by best-fit decreasing in groups small enough for one task.  For each group
dual feasible functions give a lower bound on the sequences it needs.  A group
that meets its bound is certified: no other packing of it is shorter, and only
its one least filled sequence is opened again.  A group above its bound opens
all sequences that aren't full.  Opened pieces are exchanged: they are dealt
into new groups and packed again, until one group holds them all.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewatch.llm.stored import stored

SEQUENCE_TOKENS = 2048
SEPARATOR = 0  # token id that ends each document
GROUP_PIECES = 2000
MOST_ROUNDS = 5

#: How byte-level BPE vocabularies of this kind split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The split above backtracks over white space, too deeply for tiktoken in runs of some hundred thousand.
LONG_GAP = re.compile(r"\s{10000}")


@lru_cache(maxsize=2)
def byte_level_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The encoding that a byte-level BPE `tokenizer.json` describes.

    In such a file each byte of a token is written as one printable character:
    printable Latin-1 bytes as themselves, the others as U+0100 and up.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content.get("added_tokens", [])}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in content["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding(tokenizer_json, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def text_encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    """The ids of a text as the tokenizers library gives them; a special token's string is that token.

    tiktoken merges in a fifth of the time and takes all texts but those with
    very long runs of white space, which the tokenizers library encodes.
    """
    fast = byte_level_encoding(tokenizer_json)
    thorough = lru_cache(maxsize=1)(lambda: Tokenizer.from_file(tokenizer_json))
    return lambda text: (thorough().encode(text, add_special_tokens=False).ids if LONG_GAP.search(text)
                         else fast.encode(text, allowed_special="all"))


def token_pieces(docs: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text",
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's token ids, cut where it is longer than a sequence.

    `ids` holds little-endian unsigned 32-bit integers.  A document ends with
    SEPARATOR; a null or empty text is a separator alone.  All pieces of a
    long document but the first fill a sequence.
    """
    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(tokenizer_json)
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = []
                for key, words in batch.iloc[at:at + 512].itertuples(index=False):
                    ids = np.array([*encode(words or ""), SEPARATOR], "<u4")
                    first = (len(ids) - 1) % capacity + 1
                    starts = [0, *range(first, len(ids), capacity)]
                    rows += [(key, piece, start, end - start, ids[start:end].tobytes())
                             for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                out["doc_id"] = out["doc_id"].astype(batch.iloc[:, 0].dtype)
                yield out

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text)).mapInPandas(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length: str = "length") -> DataFrame:
    """Add `sequence_id` and `offset` to every row; lengths are from 1 to `capacity`.

    Rows of a sequence fill it gaplessly from offset 0.  Repeated rows are
    packed one by one.
    """
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    open_pieces, placed = pieces.select("_row", F.col(length).alias("length")), []
    for round_ in range(MOST_ROUNDS):
        groups = -(-open_pieces.count() // GROUP_PIECES)
        last = groups <= 1 or round_ == MOST_ROUNDS - 1
        dealt = open_pieces.withColumn("group", F.pmod(F.xxhash64("_row", F.lit(round_)), F.lit(max(groups, 1))))
        result = stored(dealt.groupBy("group").applyInPandas(
            _pack_group(capacity, round_, last), "_row long, length long, sequence_id long, offset long, opened boolean"),
            "packed")
        placed.append(result.where("not opened"))
        if last:
            break
        open_pieces = result.where("opened").select("_row", "length")
    settled = placed[0]
    for more in placed[1:]:
        settled = settled.union(more)
    return (pieces.drop("sequence_id", "offset").join(settled.select("_row", "sequence_id", "offset"), "_row")
            .drop("_row"))


def _pack_group(capacity: int, round_: int, last: bool):
    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        lengths = pieces["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(sequence, weights=lengths)
        opened = np.zeros(len(filled), bool)
        if not last:
            if len(filled) == fewest_sequences(lengths, capacity):
                opened[filled.argmin()] = filled.min() < capacity
            else:
                opened = filled < capacity
        first = (round_ << 56) + (int(key[0]) << 24)
        return pd.DataFrame({"_row": pieces["_row"], "length": lengths, "sequence_id": first + sequence,
                             "offset": offset, "opened": opened[sequence]})

    return pack


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each length's bin and offset in it: longest first, into the bin that it leaves least room in."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = (fitting & -fitting).bit_length() - 1 + size
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_ = capacity, used
            used += 1
        bins[i], offsets[i] = bin_, capacity - room
        left = room - size
        if left:
            by_room[left].append(bin_)
            rooms |= 1 << left
    return bins, offsets


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that `lengths` need, the best over two families of dual feasible functions.

    Such a function maps sizes so that what fits in one bin still does, hence
    the mapped sizes' total can't exceed the bins used.  The first family
    counts a size over capacity - t as a whole bin and ignores those under t;
    the second rounds sizes down to multiples of capacity / (k + 1), those on a
    multiple excepted.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    up_to, tokens = np.cumsum(count), np.cumsum(count * size)
    t = np.arange(1, capacity // 2 + 1)
    whole, middle = up_to[-1] - up_to[capacity - t], tokens[capacity - t] - tokens[t - 1]
    best = int((whole + -(-middle // capacity)).max(initial=-(-int(tokens[-1]) // capacity)))
    for k in range(1, 21):
        parts, exact = size * (k + 1) // capacity, size * (k + 1) % capacity == 0
        # In units of 1 / (k * (k + 1)), so that the total stays whole.
        total = int((count * np.where(exact, parts * k, parts * (k + 1))).sum())
        best = max(best, -(-total // (k * (k + 1))))
    return best
