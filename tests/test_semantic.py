"""The semantic model: term resolution, synonyms, grains and the empty case."""

from __future__ import annotations

import pytest

from fixtures import golden_rows, records
from tidewatch.operators import semantic as SEM
from tidewatch.plans.layers import Layers


@pytest.fixture(scope="module")
def serving(spark):
    return Layers(records(spark, golden_rows())).serving


@pytest.mark.parametrize("label, canonical", [
    ("Traffic", "total_requests"), ("  volume ", "total_requests"), ("PEAK LATENCY", "worst_p95_latency"),
    ("average error rate", "avg_error_rate"), ("total_errors", "total_errors")])
def test_metric_synonyms(label, canonical):
    assert SEM.resolve(label, "metric").name == canonical


def test_dimension_synonyms():
    assert SEM.resolve("Component", "dimension").name == "service"
    assert SEM.resolve("timestamp", "dimension").name == "minute_bucket"


@pytest.mark.parametrize("label, kind", [("failure rate", "metric"), ("throughput", "metric"),
                                         ("traffic", "dimension")])
def test_unknown_or_wrong_kind_fails(label, kind):
    with pytest.raises(SEM.UnknownTerm):
        SEM.resolve(label, kind)


def test_request_with_synonyms_uses_canonical_columns(serving):
    df = SEM.semantic_query(serving, ["Traffic", "peak latency"], ["microservice"])
    assert df.columns == ["service", "total_requests", "worst_p95_latency"]
    got = {r.service: (r.total_requests, r.worst_p95_latency) for r in df.collect()}
    assert got["cart"] == (5, 3000.0) and got["auth"] == (1, None)


def test_overall_on_no_rows_is_one_null_row(serving):
    rows = SEM.semantic_query(serving.limit(0), SEM.ALL_METRICS).collect()
    assert len(rows) == 1 and all(v is None for v in rows[0])


def test_facts_keep_the_grain(serving):
    assert SEM.semantic_facts(serving).count() == serving.count()
