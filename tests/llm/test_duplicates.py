"""Duplicate searches against comparisons of all pairs, on small tables with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tidewatch.llm import components
from tidewatch.llm.components import connected_components
from tidewatch.llm.embeddings import near_duplicate_vectors
from tidewatch.llm.lines import without_repeated_lines
from tidewatch.llm.passages import repeated_passages
from tidewatch.llm.simhash import near_duplicate_groups, near_pairs, search_keys, simhash

DOCS = "doc_id long, text string, lang string, source string"


def smallest_reachable(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def words(rng, n):
    return [rng.choice("abcdefgh") + str(rng.randrange(500)) for _ in range(n)]


def test_components_of_chains_and_hubs(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(1, 60)] + [
        (rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)] + [(5, 5), (1, 0)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame([*links, (None, 7), (7, None)], "a long, b long")).collect()}
    want = smallest_reachable({x for pair in links for x in pair}, links)
    assert got == {k: v for k, v in want.items() if k != v}


def test_fingerprints_within_three_bits_share_a_key():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    for bits in range(4):
        near = prints.copy()
        for i in range(len(near)):
            for place in rng.choice(64, bits, replace=False):
                near[i] ^= np.uint64(1 << int(place))
        kept, probes = (set(zip(*(x.tolist() for x in search_keys(p, probing)))) for p, probing in ((prints, False), (near, True)))
        assert {row for row, _ in kept & probes} == set(range(len(prints)))


def test_search_keys_are_never_broadcast(spark):
    pairs = near_pairs(spark.range(1000).selectExpr("xxhash64(id) as simhash"), "simhash")
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_near_duplicate_groups_broadcast_no_table(spark):
    docs = spark.range(100).selectExpr("id as doc_id", "concat_ws(' ', id div 2, 'a', 'b', 'c') as text")
    links = spark.range(1, 100).selectExpr("id as big", "id - 1 as small")
    for found in (near_duplicate_groups(docs), components._to_smallest_around(links), components._to_smallest_below(links)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for base in range(12):
        text = words(rng, 120)
        for copy in range(4):
            changed = list(text)
            for _ in range(copy):
                changed[rng.randrange(120)] = "new"
            rows.append((len(rows), " ".join(changed), "en", "s"))
    rows += [(100, None, None, None), (101, "", "en", None), (102, " \n", "en", "s"), (103, "one two", "en", "s"),
             (104, "ONE\ttwo", "en", "s"), (0, rows[0][1], "en", "s"), (105, "long " * 30000, "en", "s")]
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    prints = {r[0]: simhash(None if r[1] is None else r[1].encode()) for r in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = smallest_reachable(prints, linked)
    assert len(got) == len(rows) and {r.doc_id: r.component_id for r in got} == want
    assert want[101] == want[102] == 100 and want[104] == 103


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((150, 24))
    near = base[:60] + rng.standard_normal((60, 24)) * 0.25
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near, base[:5], base[:5] * 1e-3]).astype(np.float32))]
    short = np.repeat(rng.standard_normal((20, 6)), 2, axis=0) + rng.standard_normal((40, 6)) * 0.1
    rows += [(len(rows) + i, v.tolist()) for i, v in enumerate(short.astype(np.float32))]  # of another length
    plain = np.zeros((len(rows), 30))
    for i, v in rows:
        plain[i, :24] = v if len(v) == 24 else 0
        plain[i, 24:] = v if len(v) == 6 else 0
    plain /= np.linalg.norm(plain, axis=1)[:, None]
    links = (plain @ plain.T >= 0.9) & ~np.eye(len(plain), dtype=bool)
    want = smallest_reachable(range(len(rows)), list(zip(*np.nonzero(links))))
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] + [1.0] * 23), (903, [None] + [1.0] * 23),
           (904, [float("inf")] * 24), (905, [1.0]), (906, [])]
    got = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame([(*row, 7) for row in rows + odd], "vec_id long, embedding array<float>, size int")).collect()}
    assert links.sum() > 50 and links[-40:].sum() >= 30
    for i in range(len(rows)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (links[i].sum(), want[i], want[i] == i)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_lines_equal_brute_force(spark):
    rng = random.Random(5)
    pool = [words(rng, rng.randrange(1, 14)) for _ in range(25)]
    rows = []
    for i in range(40):
        lines = []
        for _ in range(rng.randrange(0, 6)):
            line = list(rng.choice(pool))
            change = rng.randrange(5)
            if change == 1:
                line[rng.randrange(len(line))] = "x"
            elif change == 2:
                line.insert(rng.randrange(len(line) + 1), "y")
            elif change == 3 and len(line) > 1:
                line.pop(rng.randrange(len(line)))
            lines.append(" ".join(line))
        rows.append((i, "\n".join([*lines, ""]), "en", "s"))
    rows.append((50, None, None, None))
    earlier, want = [], {}
    for doc, text, *_ in rows[:-1]:
        kept = []
        for line in text.split("\n"):
            near = line.strip() and any(
                line == e or min(len(line.split(" ")), len(e.split(" "))) >= 8 and edit_distance(line.split(" "), e.split(" ")) <= 1
                for e in earlier)
            earlier.append(line)
            if not near:
                kept.append(line)
        want[doc] = "\n".join(kept)
    got = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {**want, 50: None}


def test_passages_found_wherever_they_begin(spark):
    rng = random.Random(6)
    passage = words(rng, 55)
    rows = [(i, " ".join(words(rng, 20 + 13 * i) + (passage if i < 8 else []) + words(rng, 30)), "en", "s") for i in range(14)]
    rows += [(90, None, None, None), (91, "", "en", "s"), (92, "few words", "en", "s"), (93, "few words", "en", "s")]
    got = repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id for r in got} == set(range(8))
    assert {r.doc_id for r in got if not r.removed} == {0}
    for r in got:
        start = 20 + 13 * r.doc_id
        # A paragraph may reach one word past the passage and still be similar enough.
        assert start <= r.first_word and r.first_word + r.words <= start + 56 and r.first_doc_id == 0


def test_passages_equal_brute_force(spark):
    """All copies of 19 words or more in full, of a template with many endings too, and similar lines whole."""
    rng = random.Random(8)
    template, copied, long = words(rng, 18), words(rng, 30), words(rng, 300)
    texts = [words(rng, 9) + template + [f"x{i % 6}", f"y{i}"] + words(rng, 9) for i in range(36)]
    texts += [words(rng, rng.randrange(40)) + copied[i % 4:] + words(rng, 25) for i in range(12)]
    texts += [long, words(rng, 7) + long[3:-2] + words(rng, 7), long[:150] + ["edited"] + long[151:], ["again"] * 70]
    first, want = {}, {}
    runs = [(tuple(text[at:at + 19]), i, at) for i, text in enumerate(texts) for at in range(len(text) - 18)]
    for run, *place in runs:
        first.setdefault(run, place)
    counts = Counter(run for run, *_ in runs)
    for run, i, at in runs:
        if counts[run] > 1:
            removed = first[run][0] != i or at - first[run][1] >= 19
            want.setdefault((i, removed), set()).update(range(at, at + 19))
    shingles = [{tuple(text[at:at + 5]) for at in range(len(text) - 4)} for text in texts]
    alike = [(i, j) for i in range(len(texts)) for j in range(i) if len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j])]
    group = smallest_reachable(range(len(texts)), alike)
    for i in {i for pair in alike for i in pair}:
        want.setdefault((i, group[i] != i), set()).update(range(len(texts[i])))
    got = {}
    for r in repeated_passages(spark.createDataFrame([(i, " ".join(t), "en", "s") for i, t in enumerate(texts)], DOCS)).collect():
        got.setdefault((r.doc_id, r.removed), set()).update(range(r.first_word, r.first_word + r.words))
    assert got == want


def test_edited_lines_are_removed_whole(spark):
    rng = random.Random(9)
    line = words(rng, 60)
    edited = [line[:at] + [f"edit{at}"] + line[at + 1:] for at in (30, 8, 52, 30)]
    texts = ["\n".join(" ".join(part) for part in (words(rng, 12), text, words(rng, 25))) for text in [line, *edited]]
    got = repeated_passages(spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], DOCS)).collect()
    assert {(r.doc_id, r.first_word, r.words) for r in got if r.removed} == {(i, 12, 60) for i in range(1, 5)}
    assert (0, 12, 60) in {(r.doc_id, r.first_word, r.words) for r in got if not r.removed}


@pytest.mark.parametrize("search", [near_duplicate_groups, without_repeated_lines, repeated_passages])
def test_no_rows(spark, search):
    assert search(spark.createDataFrame([], DOCS)).count() == 0


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
