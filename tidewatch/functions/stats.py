"""Health measures shared by every aggregate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A request is an error when its status code is at least this.
ERROR_STATUS = 500


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_error(status: Column | str = "status_code", min_status: int = ERROR_STATUS) -> Column:
    """Server-side failure; 4xx and NULL statuses are requests, not errors."""
    return _col(status) >= min_status


def error_count(status: Column | str = "status_code") -> Column:
    return F.count_if(is_error(status))


def div0(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that yields 0.0 for a zero divisor and propagates NULL."""
    num, den = _col(numerator), _col(denominator)
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def exact_percentile(col: Column | str, p: float, times: Column | str | None = None) -> Column:
    """Exact percentile interpolated at position p*(n-1) over non-NULL values.

    `times` says how often a row's value counts, by default once.

    Spark keeps one count per distinct value per group, and whole-number
    latencies keep that map small, so partial aggregation stays cheap.
    """
    return F.percentile(_col(col), F.lit(p), *([] if times is None else [_col(times)]))


def p95(col: Column | str = "latency_ms") -> Column:
    return exact_percentile(col, 0.95)

