"""Readers of the input tables: channel deliveries, channel polls and the service catalog.

Every reader declares its schema, so nothing is inferred from the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewatch import schemas

LOG_RECORDS = "log_records"
CHANNEL_STATUS = "channel_status"
SERVICE_CATALOG = "service_catalog"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Re-split a scan that yields fewer partitions than the cluster has cores.

    Payload parsing is the costliest step of every job and runs before the
    first shuffle, so a source stored as a few large row groups would
    otherwise parse on a few cores.  A source of many files is left alone.

    Deliveries are dealt by position and landing time.  Dealing them in turns
    would first sort each row group, payloads included, in one task's memory.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, "offset_token", "landed_at")
    return df


def read_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """All channel deliveries: raw_payload, landed_at, channel, offset_token."""
    df = spark.read.schema(schemas.LOG_RECORDS).parquet(table_path(folder, LOG_RECORDS))
    return spread(df)


def read_channel_status(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.CHANNEL_STATUS).parquet(table_path(folder, CHANNEL_STATUS))


def read_service_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.SERVICE_CATALOG).parquet(table_path(folder, SERVICE_CATALOG))


def stream_log_records(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries as a stream of Parquet files dropped into a landing folder."""
    reader = spark.readStream.schema(schemas.LOG_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_event_changes(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Changes made at the events' source, as a stream of Parquet files dropped into a folder."""
    reader = spark.readStream.schema(schemas.EVENT_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
