"""Changes made to events at their source: inserts, updates and deletes.

Only the last change of an event counts, whatever order the changes arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.silver import drop_heartbeats
from tidewatch.schemas import EVENT_CHANGES, SILVER_COLUMNS

OPERATIONS = ("insert", "update", "delete")


def is_valid() -> Column:
    """True for a change that names its event and one of the three operations."""
    return F.col("event_id").isNotNull() & F.col("op").isin(*OPERATIONS)


def events_after(changes: DataFrame) -> DataFrame:
    """Silver rows of the changed events: none for deleted ones, heartbeats and those without a level.

    An event's last change has the greatest `change_seq`; ties go to the
    greatest other columns in their order, nulls lowest.
    """
    order = [name for name in EVENT_CHANGES.fieldNames() if name != "event_id"]
    last = changes.groupBy("event_id").agg(F.max(F.struct(*order)).alias("last")).select("event_id", "last.*")
    return drop_heartbeats(last.where("op <> 'delete'").withColumnRenamed("committed_at", "landed_at")).select(*SILVER_COLUMNS)
