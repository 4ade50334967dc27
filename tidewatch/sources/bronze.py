"""Bronze landing: parse each channel delivery and keep it unchanged.

A delivery lands when its payload is strict JSON with an object at the top
level; anything else is rejected, counted and can be quarantined with the
reason.  Bronze keeps every delivery, redeliveries and replays included.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import types as T
from pyspark.sql import functions as F

from tidewatch.functions import payload as P

_META = ("landed_at", "channel", "offset_token")


def with_parsed(records: DataFrame, observation: Observation | str | None = None) -> DataFrame:
    """Add `parsed` (the variant payload) and `landable`, and count both outcomes.

    The counts (`records`, `rejected`) are observed metrics computed in the
    same pass; pass an `Observation` (batch) or a name (streaming progress) to
    read them.  The observation point also keeps later filters on `landable`
    above the parse, so each payload is parsed once, on the partitions the
    input was spread over.
    """
    parsed = records.withColumn("parsed", P.parse_payload("raw_payload"))
    flagged = parsed.withColumn("landable", F.coalesce(P.is_landable("parsed", "raw_payload"), F.lit(False)))
    name = observation if observation is not None else f"landing_{uuid.uuid4().hex[:12]}"
    return flagged.observe(name, F.count(F.lit(1)).alias("records"),
                           F.count_if(~F.col("landable")).alias("rejected"))


def landed_rows(flagged: DataFrame) -> DataFrame:
    """Bronze columns of the landable rows of `with_parsed` output."""
    return flagged.where(F.col("landable")).select(F.col("parsed").alias("raw_payload"), *_META)


def land(records: DataFrame, observation: Observation | str | None = None) -> DataFrame:
    """Bronze rows of the landable deliveries: raw_payload variant plus landing columns."""
    return landed_rows(with_parsed(records, observation))


def rejected(records: DataFrame) -> DataFrame:
    """Every delivery that cannot be landed, with the first reason that applies."""
    reason = P.reject_reason("raw_payload")
    return (
        records.select("raw_payload", *_META, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def as_bronze(events: DataFrame, payload: str = "payload", landed_at: Column | None = None) -> DataFrame:
    """Wrap events unchanged as Bronze rows (raw_payload, landed_at).

    `payload` may be JSON text (parsed; unparsable or non-object text is
    left out) or a struct (converted to a variant object as is).  Without
    `landed_at` the landing time is now, in the session's wall clock.
    """
    col = F.col(payload)
    kind = events.schema[payload].dataType
    landed = F.localtimestamp() if landed_at is None else landed_at
    if isinstance(kind, T.StringType):
        parsed = P.parse_payload(col)
        keep = F.coalesce(P.is_landable(parsed, col), F.lit(False))
        return events.where(keep).select(parsed.alias("raw_payload"), landed.cast("timestamp_ntz").alias("landed_at"))
    return events.select(F.to_variant_object(col).alias("raw_payload"), landed.cast("timestamp_ntz").alias("landed_at"))
