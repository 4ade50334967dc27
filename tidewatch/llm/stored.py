"""Intermediate tables in the session's shared folder.

Several operators read one intermediate result more than once, or refine it
in rounds.  Writing it as Parquet computes it once, cuts its lineage, and
keeps it readable after an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tidewatch.sources.tables import shared_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the shared folder and return it read back."""
    spark = df.sparkSession
    path = f"{shared_root(spark).rstrip('/')}/tidewatch/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
