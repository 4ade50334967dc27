"""The service-health semantic model: named dimensions, facts and metrics.

Metrics are named aggregate expressions over the Serving table; a request
names metrics and dimensions, optionally by synonym, and becomes one
`groupBy().agg()`.  Term lookup ignores case and surrounding white space; an
unknown term, or a term of the wrong kind, fails the request.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.stats import div0


@dataclass(frozen=True)
class Term:
    name: str
    kind: str  # "dimension", "fact" or "metric"
    synonyms: tuple[str, ...]
    build: Callable[[], Column]


# The model: two dimensions, four facts and four metrics over Serving.
DIMENSIONS = (
    Term("service", "dimension", ("service name", "microservice", "component"), lambda: F.col("service")),
    Term("minute_bucket", "dimension", ("time", "minute", "timestamp"), lambda: F.col("minute_bucket")),
)
FACTS = (
    Term("request_count", "fact", (), lambda: F.col("request_count")),
    Term("error_count", "fact", (), lambda: F.col("error_count")),
    Term("error_rate", "fact", ("error percentage", "failure rate"), lambda: F.col("error_rate")),
    Term("p95_latency_ms", "fact", ("latency", "response time", "p95"), lambda: F.col("p95_latency_ms")),
)
METRICS = (
    Term("total_requests", "metric", ("traffic", "volume"), lambda: F.sum("request_count")),
    Term("total_errors", "metric", (), lambda: F.sum("error_count")),
    Term("avg_error_rate", "metric", ("average error rate",), lambda: F.avg("error_rate")),
    Term("worst_p95_latency", "metric", ("worst latency", "peak latency"), lambda: F.max("p95_latency_ms")),
)
ALL_METRICS = tuple(t.name for t in METRICS)


class UnknownTerm(ValueError):
    """A request named a term the model lacks, or a term of the wrong kind."""


def _index() -> dict[str, Term]:
    out: dict[str, Term] = {}
    for term in DIMENSIONS + FACTS + METRICS:
        for label in (term.name,) + term.synonyms:
            out[label.lower()] = term
    return out


_INDEX = _index()


def resolve(label: str, kind: str) -> Term:
    """The term a name or synonym stands for; raises UnknownTerm otherwise."""
    term = _INDEX.get(label.strip().lower())
    if term is None:
        raise UnknownTerm(f"unknown term {label!r}")
    if term.kind != kind:
        raise UnknownTerm(f"{label!r} is a {term.kind}, not a {kind}")
    return term


def semantic_query(serving: DataFrame, metrics: Iterable[str], dimensions: Iterable[str] = (),
                   where: Column | None = None) -> DataFrame:
    """Named metrics by named dimensions; `where` filters Serving rows first.

    With no dimension the result is one row, of NULLs when no rows qualify.
    Output columns take the canonical names, dimensions first.
    """
    dims = [resolve(d, "dimension") for d in dimensions]
    mets = [resolve(m, "metric") for m in metrics]
    if not mets:
        raise UnknownTerm("a request needs at least one metric")
    rows = serving if where is None else serving.where(where)
    aggs = [m.build().alias(m.name) for m in mets]
    if dims:
        return rows.groupBy(*[d.build().alias(d.name) for d in dims]).agg(*aggs)
    return rows.agg(*aggs)


def semantic_facts(serving: DataFrame, facts: Iterable[str] = tuple(t.name for t in FACTS),
                   dimensions: Iterable[str] = ("service", "minute_bucket")) -> DataFrame:
    """Facts at the table's own grain, without aggregating."""
    dims = [resolve(d, "dimension") for d in dimensions]
    fs = [resolve(f, "fact") for f in facts]
    return serving.select(*[d.build().alias(d.name) for d in dims], *[f.build().alias(f.name) for f in fs])


def service_scorecard(serving: DataFrame) -> DataFrame:
    """Totals and the average per-minute error rate per service, worst average first."""
    return (
        semantic_query(serving, ["total_requests", "total_errors", "avg_error_rate"], ["service"])
        .orderBy(F.col("avg_error_rate").desc_nulls_last(), F.col("service").asc_nulls_last())
    )


def error_rate_comparison(serving: DataFrame) -> DataFrame:
    """Pooled rate (sum of errors over sum of requests) next to the mean per-minute rate."""
    return (
        serving.groupBy("service")
        .agg(F.sum("error_count").alias("_e"), F.sum("request_count").alias("_r"),
             F.avg("error_rate").alias("avg_error_rate"))
        .select("service", div0("_e", "_r").alias("pooled_error_rate"), "avg_error_rate")
        .withColumn("difference", F.col("avg_error_rate") - F.col("pooled_error_rate"))
    )
