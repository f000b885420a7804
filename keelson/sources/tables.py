"""Named platform tables stored as Parquet under one folder.

``TableSet(spark, root)`` gives every job the same way to read ``customers``,
``orders_raw`` and the rest. Reads are lazy: projections and filters applied later
reach the Parquet scan (column pruning, pushed filters, row-group skipping).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """``<root>/<name>.parquet`` when it exists locally or remotely, else ``<root>/<name>``."""
    candidate = f"{root.rstrip('/')}/{name}.parquet"
    if "://" in root and not root.startswith("file:"):
        return candidate
    local_root = root[len("file:"):] if root.startswith("file:") else root
    if os.path.exists(os.path.join(local_root, f"{name}.parquet")):
        return candidate
    return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class TableSet:
    """Lazy access to the platform's tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
