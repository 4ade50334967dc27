"""Which conversations begin alike: the prefix tree of all of them, with what sharing its nodes saves.

Conversations are sorted by their turns and cut into shards of bounded size,
so that one opening shared by very many conversations still spreads over many
tasks.  A shard writes its tree as balanced parentheses.  The parenthesis that
closes a node delimits its subtree, so the subtree's leaves, conversations and
savings are differences of running totals.  Nodes that reach over a shard's
edge lie on the paths to its first and last conversation.  Each shard counts
its part of these shared nodes, and the parts are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.stored import stored

SHARD_NODES = 100_000
_TURN = 16  # bytes of a turn's digest
_FAN = 16   # blocks that one block of the next level sums up
_NO_ENDS = hashlib.sha256(b"").hexdigest()

_PARTS = """conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
            saved_tokens long, ends_sha256 string, node binary, parent binary, ends string, shard int"""
_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def conversation_trie(turns: DataFrame) -> DataFrame:
    """One row for each distinct beginning of a conversation, from the empty one on.

    `turns` has (conv_id, position, role, text).  Turns follow each other by
    position, equal positions by role and text; repeated rows are repeated
    turns.  A row with a null position is no turn and only says that the
    conversation exists.  A null role or text is empty.  Turns without a
    conv_id belong to no conversation and are left out.

    A node has its smallest conversation (`conv_id`), `depth` in turns, its
    parent's `parent_conv_id`, how many conversations begin with it (`n_convs`),
    `n_children`, the childless nodes in its subtree (`n_leaves`), the
    characters that storing each of the subtree's nodes once saves
    (`saved_tokens`), and `ends_sha256`, a checksum of the ids that end there.

    Each conversation's turns are held in one row as 20 bytes a turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    step = F.struct("position", role.alias("role"), F.md5(F.concat_ws(":", F.char_length(role), F.concat(role, text))).alias("digest"),
                    F.char_length(text).alias("size"))
    steps = F.sort_array(F.collect_list(F.when(F.col("position").isNotNull(), step)))
    paths = (turns.where("conv_id is not null").groupBy("conv_id").agg(steps.alias("steps"))
             .select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.size").alias("sizes")))
    paths = stored(paths, "conversations")
    nodes = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = stored(paths.repartitionByRange(-(-nodes // SHARD_NODES) or 1, "path", "conv_id")
                    .withColumn("shard", F.spark_partition_id()), "conversation-shards")

    # One row for each shard.
    in_order = Window.orderBy("shard")
    edges = (shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
             .select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after")))
    parts = stored(shards.groupBy("shard").cogroup(edges.groupBy("shard")).applyInPandas(_shard_nodes, _PARTS), "conversation-nodes")

    shared = parts.where("node is not null")
    ends = (shared.where("ends is not null").select("node", "shard", "ends").repartition("node")
            .sortWithinPartitions("node", "shard").mapInPandas(_checksums, "node binary, ends_sha256 string"))
    merged = stored(shared.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                               F.first("parent").alias("parent"), *[F.sum(c).alias(c) for c in _COUNTS])
                    .join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS))),
                    "shared-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256", "parent"]
    every = parts.where("node is null").select(*columns).unionByName(
        merged.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent_conv_id"))
    return every.join(parents, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_parent_conv_id")).select(*columns[:-1])


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where the parentheses opened at `opens` close; `excess` is how many are open after each position.

    Blocks of blocks hold their least excess.  A search leaves its block
    upwards until a later block falls below the opening's level, then goes down
    into that block.
    """
    levels = [excess]
    while len(levels[-1]) > 1:
        padded = np.pad(levels[-1], (0, -len(levels[-1]) % _FAN), constant_values=np.iinfo(excess.dtype).max)
        levels.append(padded.reshape(-1, _FAN).min(axis=1))
    wanted, at = excess[opens] - 1, opens + 1
    height = np.zeros(len(opens), np.int64)
    rising = np.arange(len(opens))
    for level, least in enumerate(levels):
        leaving = [rising[:0]]
        while len(rising):
            hit = least[at[rising]] <= wanted[rising]
            height[rising[hit]] = level
            rising = rising[~hit]
            at[rising] += 1
            searched = at[rising] % _FAN == 0
            leaving.append(rising[searched])
            rising = rising[~searched]
        rising = np.concatenate(leaving)
        at[rising] //= _FAN
    for level in range(len(levels) - 1, 0, -1):
        searching = np.flatnonzero(height == level)
        height[searching] = level - 1
        at[searching] *= _FAN
        while len(searching):
            searching = searching[levels[level - 1][at[searching]] > wanted[searching]]
            at[searching] += 1
    return at


def _common_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns both paths begin with; -1 if one of them doesn't exist."""
    if a is None or b is None:
        return -1
    turns = 0
    while (turns + 1) * _TURN <= min(len(a), len(b)) and a[turns * _TURN:(turns + 1) * _TURN] == b[turns * _TURN:(turns + 1) * _TURN]:
        turns += 1
    return turns


def _beginnings(path: bytes, turns: int) -> list[bytes]:
    """A digest of each beginning of the path, from the empty one to that of `turns` turns."""
    digest = hashlib.md5()
    found = [digest.digest()]
    for at in range(0, turns * _TURN, _TURN):
        digest.update(path[at:at + _TURN])
        found.append(digest.digest())
    return found


def _shard_nodes(key: tuple, rows: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard's tree; those that other shards have too carry `node` and this shard's part."""
    rows = rows.sort_values(["path", "conv_id"], ignore_index=True)
    paths, ids = rows["path"].tolist(), rows["conv_id"].to_numpy()
    before, after = (None if pd.isna(p) else p for p in edges.iloc[0][["before", "after"]])
    depths = np.array([len(p) // _TURN for p in paths])
    common = np.array([-1, *(_common_turns(a, b) for a, b in zip(paths, paths[1:]))])
    shared_before, shared_after = _common_turns(before, paths[0]), _common_turns(paths[-1], after)

    # Nodes in the order in which sorted conversations open them.
    opened = depths - common
    first = np.cumsum(opened) - opened
    opener = np.repeat(np.arange(len(paths)), opened)
    depth = np.arange(len(opener)) - first[opener] + common[opener] + 1
    size = np.concatenate([([0, *sizes] if c < 0 else sizes[c:]) for c, sizes in zip(common, rows["sizes"])]).astype(np.int64)
    above, spine = np.full(len(opener), -1), []
    for start, count, turns in zip(first.tolist(), opened.tolist(), common.tolist()):
        del spine[turns + 1:]
        if count:
            above[start] = spine[-1] if spine else -1
            above[start + 1:start + count] = np.arange(start, start + count - 1)
            spine += range(start, start + count)
    new = np.ones(len(opener), bool)
    new[:shared_before + 1] = False

    closed = np.cumsum(np.concatenate([[0], depths[:-1] - common[1:]]))
    opens = np.arange(len(opener)) + closed[opener]
    parentheses = np.full(2 * len(opener), -1, np.int64)
    parentheses[opens] = 1
    end = np.arange(len(opener)) + (find_close(np.cumsum(parentheses), opens) - opens + 1) // 2  # after the last node of the subtree
    leaf = parentheses[opens + 1] < 0
    if shared_after == depths[-1]:
        leaf[spine[-1]] = False  # the next shard has it again or goes on from it

    def total(of_nodes: np.ndarray) -> np.ndarray:
        """The sum over each node's subtree."""
        running = np.concatenate([[0], np.cumsum(of_nodes)])
        return running[end] - running[:-1]

    last = first + opened - 1  # the node at which each conversation ends
    members = np.searchsorted(last, np.arange(len(opener))), np.searchsorted(last, end)
    n_convs = members[1] - members[0]
    smallest = np.minimum.reduceat(np.append(ids, ids[-1]), np.stack(members, axis=1).ravel())[::2]
    ends = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(members[0], np.searchsorted(last, np.arange(len(opener)), "right"))]

    node = np.full(len(opener), None, object)
    node[:shared_before + 1] = _beginnings(paths[0], shared_before)[:shared_before + 1]
    node[spine[:shared_after + 1]] = _beginnings(paths[-1], shared_after)[:shared_after + 1]
    shared = np.array([n is not None for n in node])
    return pd.DataFrame({
        "conv_id": smallest, "depth": depth,
        "parent_conv_id": pd.array(np.where((above < 0) | shared[above], None, smallest[above]), "Int64"),
        "n_convs": n_convs, "n_children": np.bincount(above[new & (above >= 0)], minlength=len(opener)),
        "n_leaves": total(leaf), "saved_tokens": total((n_convs - new) * size),
        "ends_sha256": [None if s else hashlib.sha256(e.encode()).hexdigest() for s, e in zip(shared, ends)],
        "node": node, "parent": np.where(above < 0, None, node[above]),
        "ends": [e if s and e else None for s, e in zip(shared, ends)], "shard": key[0]})


def _checksums(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, whose parts arrive sorted; a node's parts are never held together."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, part in zip(batch["node"], batch["ends"]):
            if key == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(part.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])
