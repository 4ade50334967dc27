"""Exact selection and block-stitched offset gaps against sorted Python lists."""

from __future__ import annotations

import random

import pytest

from tidewatch.operators import audit as AU
from tidewatch.operators import trends as TR


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_kth_smallest_matches_sorting(spark, seed):
    rng = random.Random(seed)
    values = [rng.choice([rng.randint(-10**12, 10**12), rng.randint(0, 50), 7]) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    ordered = sorted(values)
    for k in (0, 1, len(values) // 2, (len(values) - 1) // 2, len(values) - 1):
        assert TR.kth_smallest_micros(df, k) == ordered[k]


def test_kth_smallest_of_nothing(spark):
    assert TR.kth_smallest_micros(spark.createDataFrame([], "v long"), 0) is None


@pytest.mark.parametrize("block", [4, 1 << 20])
def test_gaps_across_blocks(spark, block):
    present = {"a": [0, 1, 2, 7, 8, 9, 10, 31, 32, 33], "b": [5], "c": [3, 3, 4, 6]}
    rows = [(None, None, ch, o) for ch, offs in present.items() for o in offs]
    records = spark.createDataFrame(rows, "raw_payload string, landed_at timestamp_ntz, channel string, "
                                          "offset_token long")
    got = sorted(tuple(r) for r in AU.offset_gaps(records, block).collect())
    assert got == [("a", 3, 6, 4), ("a", 11, 30, 20), ("c", 5, 5, 1)]


def test_rank_within_spreads_a_hot_group(spark):
    from pyspark.sql import functions as F

    from tidewatch.operators.ranking import rank_within

    rng = random.Random(7)
    rows = [("hot", rng.random(), f"m{i}") for i in range(3000)] + [("cold", rng.random(), f"c{i}") for i in range(5)]
    rows += [(None, 0.5, "n1"), (None, 0.7, "n2")]
    df = spark.createDataFrame(rows, "g string, score double, label string").repartition(8)
    out = rank_within(df, ["g"], [F.col("score").desc(), F.col("label").asc()]).collect()
    for group in ("hot", "cold", None):
        expected = [r[2] for r in sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2]))]
        got = [r.label for r in sorted((r for r in out if r.g == group), key=lambda r: r["rank"])]
        assert got == expected
        assert sorted(r["rank"] for r in out if r.g == group) == list(range(1, len(expected) + 1))
