"""Classifiers on held-out rows, and packing, sharding, mixing and fingerprints by their laws."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidewatch.llm import queries
from tidewatch.llm.language import with_language
from tidewatch.llm.mixing import mixed, with_topic
from tidewatch.llm.packing import best_fit_decreasing, fewest_sequences, packed, token_pieces
from tidewatch.llm.sharding import interleaved_shards
from tidewatch.llm.syncmers import anchors, fingerprint, likeness, sketch


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    known = queries.read(spark, folder, "documents").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).join(known, "doc_id").where("held_out").collect()
    assert len(rows) > 150 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3!")], "doc_id long, text string")
    assert [(r.lang_pred, r.lang_score) for r in with_language(odd, None).collect()] == [("und", 0.0)] * 3


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = (queries.document_toxicity(spark, folder).join(queries.read(spark, folder, "labels"), "doc_id")
            .where("held_out").collect())
    toxic, clean = ([r.predicted for r in rows if r.toxic == label] for label in (1, 0))
    assert np.mean(toxic) > 0.7 and np.mean(clean) < 0.02


def test_tokens_come_back_from_their_sequences(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {1: "It's  a test.\n\n  Año 12345 — 你好 <|endoftext|>", 2: "", 3: None, 4: "word " * 300, 5: "  \t x" * 90, 6: "word",
             7: " " * 1_000_000 + "a<|endoftext|>", 8: "<|endoftext|><|endoftext|> x"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = packed(token_pieces(docs, path, capacity=64), capacity=64).collect()
    tokenizer = Tokenizer.from_file(path)
    assert packed(token_pieces(docs.limit(0), path)).collect() == []
    for doc, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces[:-1]]]).tolist()
        assert all(r.length == 64 for r in pieces[1:])
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_bins_and_their_bound():
    rng = np.random.default_rng(1)
    for high in (100, 60, 30):
        lengths = rng.integers(1, high + 1, 400)
        bins, _ = best_fit_decreasing(lengths, 100)
        assert np.bincount(bins, weights=lengths).max() <= 100
        assert fewest_sequences(lengths, 100) <= bins.max() + 1 <= 1.03 * fewest_sequences(lengths, 100) + 1
    assert fewest_sequences(np.array([51] * 7), 100) == 7
    assert fewest_sequences(np.array([34] * 9), 100) == 5


def test_shards_have_the_mixture(spark):
    rows = [(i, None if i % 50 == 0 else "big" if i % 3 else f"small{i % 4}", i) for i in range(1500)]
    got = interleaved_shards(spark.createDataFrame(rows, "doc_id long, source string, shard int"), 7).collect()
    assert sorted(r.doc_id for r in got) == list(range(1500))
    by_shard = defaultdict(list)
    for r in got:
        by_shard[r.shard].append(r)
    sizes = [len(s) for s in by_shard.values()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1
    whole = Counter(r[1] for r in rows)
    for shard in by_shard.values():
        assert sorted(r.slot for r in shard) == list(range(len(shard)))
        for source, n in Counter(r.source for r in shard).items():
            assert abs(n - whole[source] / 7) <= 2
    assert interleaved_shards(spark.createDataFrame([], "doc_id long, source string"), 3).count() == 0


def test_mixture_meets_its_targets(spark):
    rows = [(i, ["a", "b", None][(i % 10 > 6) + (i % 10 > 8)], "en" if i % 4 else "fr", i % 3, 10) for i in range(30000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic int, tokens long")
    drawn = mixed(docs, {"source": {"a": 1.0, "b": 1.0}, "lang": 0.5, "topic": 1.0}, keep=0.2).collect()
    shares = lambda c: {k: n / len(drawn) for k, n in Counter(r[c] for r in drawn).items()}
    assert abs(len(drawn) - 6000) < 300
    assert set(shares("source")) == {"a", "b"} and abs(shares("source")["a"] - 0.5) < 0.03
    assert abs(shares("lang")["fr"] - 0.5 / (0.5 + 0.75 ** 0.5)) < 0.03
    assert len({r.doc_id for r in drawn}) == len(drawn)


def test_topics_of_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "some words here"), (4, "some words here"), (5, "other text")]
    got = {r.doc_id: r for r in with_topic(spark.createDataFrame(rows, "doc_id long, text string"), topics=2).collect()}
    assert [got[i].tokens for i in range(1, 6)] == [0, 0, 3, 3, 2]
    assert got[1].topic == got[2].topic and got[3].topic == got[4].topic


def test_fingerprints_follow_shared_text(spark):
    rng = np.random.default_rng(3)
    text = [" ".join(map(str, rng.integers(0, 10**6, 400))) for _ in range(2)]
    mixed_text = text[0][:len(text[0]) * 3 // 4] + text[1][:len(text[1]) // 4]
    rows = [(text[0], text[0]), (text[0], mixed_text), (text[0], text[1]), ("", None), ("", "a"), ("one two", "one  two")]
    df = spark.createDataFrame(rows, "a string, b string")
    near = [r[0] for r in df.select(likeness(sketch("a"), sketch("b"))).collect()]
    assert near[0] == 1 and 0.6 < near[1] < 0.9 and near[2] < 0.1 and near[3:] == [1, 0, 1]
    prints = df.select(fingerprint(sketch("a")).alias("f")).collect()
    assert len(prints[0].f) == 64 * 16 and prints[3].f == ""

    # An anchor depends on its own words alone: a copied passage has the same ones, shifted.
    a, b = (spark.createDataFrame([(t,)], "t string").select(F.explode(anchors("t"))).select("col.*").collect()
            for t in (text[0], "before it " + text[0]))
    assert {(r.anchor, r.position + 2) for r in a} <= {(r.anchor, r.position) for r in b}
