"""Batch readers of the tracking tables stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pingroute import schemas

SCHEMAS = {
    "device_pings": schemas.DEVICE_PINGS,
    "ping_messages": schemas.PING_MESSAGES,
    "subscriptions": schemas.SUBSCRIPTIONS,
    "position_snapshot": schemas.POSITION_SNAPSHOT,
    "delivery_receipts": schemas.DELIVERY_RECEIPTS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``: a Parquet file or folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one tracking table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))
