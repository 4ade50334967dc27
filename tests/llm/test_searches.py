"""Prefix trees, collocations and top inner products against plain-Python versions.

All conversations, texts and vectors below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tidewatch.llm import queries, topk, tries
from tidewatch.llm.phrases import collocations
from tidewatch.llm.topk import highest_inner_products
from tidewatch.llm.tries import conversation_trie, find_close

TURNS = "conv_id long, position int, role string, text string, path string"


def _plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * (len(node[-1][1]) if node else 0)
    ends = {node: ",".join(str(c) for c in convs if len(conversations[c]) == len(node)) for node, convs in members.items()}
    return {(convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node],
             saved[node], hashlib.sha256(ends[node].encode()).hexdigest()) for node, convs in members.items()}


@pytest.mark.parametrize("shard_nodes", [100_000, 25, 1])
def test_trie_equals_the_plain_one_however_it_is_cut(spark, monkeypatch, shard_nodes):
    monkeypatch.setattr(tries, "SHARD_NODES", shard_nodes)
    rng = random.Random(3)
    turns = [(role, text) for role in ("user", "") for text in ("", "né", "x" * 3000)]
    conversations = {c: [rng.choice(turns) for _ in range(rng.randrange(6))] for c in range(40)}
    conversations |= {c: [("user", "né"), ("user", "né")] for c in range(40, 70)}  # many copies of one
    conversations |= {70: [], 71: [turns[1]] * 300}
    rows = [(c, i, role or None, text or None, "extra") for c, steps in conversations.items() for i, (role, text) in enumerate(steps)]
    rows += [(c, None, None, None, None) for c in conversations] + [(None, 1, "user", "of nobody", None)]
    rng.shuffle(rows)
    got = conversation_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == _plain_trie(conversations)


def test_trie_of_no_conversations_is_empty(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_closing_parentheses_are_found():
    rng = random.Random(1)
    steps, open_ = [], 0
    while len(steps) < 5000 or open_:
        up = len(steps) < 5000 and (not open_ or rng.random() < 0.55)
        steps.append(1 if up else -1)
        open_ += steps[-1]
    stack, close = [], {}
    for at, step in enumerate(steps):
        if step > 0:
            stack.append(at)
        else:
            close[stack.pop()] = at
    opens = np.array(sorted(close))
    assert find_close(np.cumsum(steps), opens).tolist() == [close[o] for o in opens.tolist()]


def _plain_collocations(docs: list[tuple], least: int, best: int) -> set[tuple]:
    counts, words = defaultdict(lambda: defaultdict(int)), defaultdict(int)
    for lang, text, *_ in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            run = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(run)
            for size in (1, 2, 3):
                for at in range(len(run) - size + 1):
                    counts[lang or "und"][tuple(run[at:at + size])] += 1
    found = set()
    for lang, count in counts.items():
        known = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        rows = []
        for phrase, a in known.items():
            within = [b for p, b in known.items() if len(p) > len(phrase) and phrase in (p[:2], p[1:])]
            if any(100 * b >= 50 * a for b in within):
                continue
            score, _, l, r = min((10 ** 6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]],
                                  count[phrase[k:]]) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), a, l, r))
        found |= {(lang, rank, p.decode(), a, l, r, words[lang], -score)
                  for rank, (score, _, p, a, l, r) in enumerate(sorted(rows)[:best], 1)}
    return found


def test_collocations_equal_the_plain_ones(spark):
    rng = random.Random(5)
    words = ["new", "New", "york", "city", "é", "\x01", "of", "the", "a"]
    docs = [(rng.choice(["en", "und", None]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\x0b", "\r\n"])
                                                      for _ in range(rng.randrange(60))), 7) for _ in range(80)]
    docs += [("en", None, 7), ("en", "", 7), ("de", "Hot dog " * 50_000, 7)] + [("en", "new york city hall", 7)] * 12
    frame = spark.createDataFrame(docs, "lang string, text string, count int")
    for best in (2000, 4):
        got = {tuple(r) for r in collocations(frame, least=5, best=best).collect()}
        assert got == _plain_collocations(docs, 5, best)


def test_collocations_of_no_texts_are_none(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


VECTORS = "vec_id long, vector array<long>, rank int"


@pytest.mark.parametrize("tile", [8192, 9])
def test_highest_inner_products_equal_all_products(spark, monkeypatch, tile):
    monkeypatch.setattr(topk, "TILE", tile)
    rng = random.Random(7)
    vectors = {i: [rng.randrange(-50, 50) for _ in range(rng.choice([6, 6, 6, 3]))] for i in range(60)}
    vectors |= {i: vectors[0] for i in range(60, 90)}               # copies, so scores tie
    vectors |= {90: [], 91: [0] * 6, 92: [2 ** 40] * 6, 93: [-2 ** 40, 1, 2, 3, 4, 5]}
    rows = [(i, v, 1) for i, v in vectors.items()] + [(94, None, 1), (95, [1, None], 1)]
    frame = spark.createDataFrame(rows, VECTORS)
    asked = frame.where("vec_id % 10 = 0 or vec_id > 89").withColumnRenamed("vec_id", "query_id")
    got = sorted(tuple(r) for r in highest_inner_products(frame, asked, 5).collect())
    want = []
    for query in (q for q in vectors if q % 10 == 0 or q > 89):
        scored = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        want += [(query, rank, i, min(-score, 2 ** 63 - 1)) for rank, (score, i) in enumerate(scored[:5], 1)]
    assert got == sorted(want)


def test_fewer_rows_than_asked_for_are_all_returned(spark):
    frame = spark.createDataFrame([(1, [1, 2], 1), (2, [3, 4], 1), (3, [-5, 0], 1)], VECTORS)
    asked = frame.withColumnRenamed("vec_id", "query_id")
    got = sorted(tuple(r) for r in highest_inner_products(frame, asked).collect())
    assert got == [(1, 1, 2, 11), (1, 2, 3, -5), (2, 1, 1, 11), (2, 2, 3, -15), (3, 1, 1, -5), (3, 2, 2, -15)]
    assert highest_inner_products(frame.limit(0), asked).collect() == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_phrases_of_all_documents(spark, data_root, name):
    folder = os.path.join(data_root, name)
    docs = queries.read(spark, folder, "documents").select("lang", "text").collect()
    got = {tuple(r) for r in queries.document_phrases(spark, folder).collect()}
    assert got == _plain_collocations(docs, 10, 2000) and got


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_nearest_of_all_embeddings(spark, data_root, name):
    folder = os.path.join(data_root, name)
    vectors = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in queries.read(spark, folder, "embeddings").collect()
               if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}
    want = set()
    for query in (q for q in vectors if q % 100 == 0):
        scored = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scored[:10], 1)}
    assert {tuple(r) for r in queries.nearest_embeddings(spark, folder).collect()} == want
