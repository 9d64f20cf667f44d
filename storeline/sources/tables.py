"""Read the shop's tables from a folder holding one Parquet dataset per table.

A dataset is either ``<root>/<name>.parquet`` (a file or a folder of part
files) or ``<root>/<name>`` (a folder). Reads are lazy: Catalyst prunes the
columns a query does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from storeline import schemas


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``; prefers ``<name>.parquet``."""
    root = root.rstrip("/")
    local = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local:
        return f"{root}/{name}.parquet"
    for candidate in (f"{name}.parquet", name):
        if os.path.exists(os.path.join(local, candidate)):
            return f"{root}/{candidate}"
    raise FileNotFoundError(f"table {name!r} not found under {root}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table, conformed to its declared schema when it has one."""
    df = spark.read.parquet(table_path(root, name))
    schema = schemas.TABLES.get(name) or schemas.EXPORTS.get(name)
    return schemas.conform(df, schema) if schema is not None else df


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several tables; a missing one fails before any work starts."""
    return {name: read_table(spark, root, name) for name in names}
