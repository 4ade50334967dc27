"""The event schema as its senders declare it, and which landed events keep to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import payload as P

TEXT_KEYS = ("event_id", "service", "endpoint", "region", "trace_id", "message")
NUMBER_KEYS = ("status_code", "latency_ms")
LEVELS = ("INFO", "WARN", "ERROR", "HEARTBEAT")


def _is_whole_number(payload: Column | str, key: str) -> Column:
    """True for a JSON number without a fraction, such as 5, 5.0 or 5e2; not for one in quotes."""
    kind = F.schema_of_variant(P.field_variant(payload, key))
    return kind.rlike("^(BIGINT|DECIMAL|DOUBLE)") & ~P.has_fraction(P.field_text(payload, key))


def mismatches(payload: Column | str = "raw_payload") -> Column:
    """The declared keys that an event lacks or sends in another form, in alphabetical order; further keys are allowed."""
    keeps = {key: P.is_json_string(payload, key) for key in TEXT_KEYS}
    keeps |= {key: _is_whole_number(payload, key) for key in NUMBER_KEYS}
    keeps["event_ts"] = P.event_time(payload).isNotNull()
    keeps["level"] = P.is_json_string(payload, "level") & P.field_text(payload, "level").isin(*LEVELS)
    keeps["dependency"] = P.is_json_string(payload, "dependency") | P.is_json_null(payload, "dependency")
    return F.array_compact(F.array(*[F.when(~F.coalesce(keeps[key], F.lit(False)), F.lit(key)) for key in sorted(keeps)]))


def with_mismatches(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("mismatches", mismatches())
