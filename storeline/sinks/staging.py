"""Staged tables in buckets of a join key.

Tables that several jobs join on one key are shuffled once, when they are staged:
rows with the same key land in the same numbered bucket, sorted. Joins on the key
then read matching buckets side by side, without another shuffle or sort.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FULL, _SMALL = 256 << 20, 4 << 20


def bucket_count(spark: SparkSession, *paths: str) -> int:
    """Buckets of at most 256 MB for the largest of the datasets; of small data one for
    each core, but none under 4 MB."""
    sizes = (spark.read.format("binaryFile").load(p).agg(F.sum("length")).first()[0] or 0 for p in paths)
    largest = max(sizes)
    return max(1, -(-largest // _FULL), min(largest // _SMALL, spark.sparkContext.defaultParallelism))


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``df`` as Parquet in ``buckets`` sorted buckets of ``key``, one file for each."""
    name = f"staged_{uuid.uuid4().hex}"
    (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(name))
    df.sparkSession.sql(f"DROP TABLE {name}")  # the files stay


def read_bucketed(spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int) -> DataFrame:
    """Read what ``write_bucketed`` wrote, in a way that joins on ``key`` can use.

    Only the catalog can tell the planner about buckets, so the folder has a table
    of its own while the result is defined.
    """
    name = f"staged_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
              f"INTO {buckets} BUCKETS LOCATION '{path}'")
    df = spark.table(name)
    df.schema  # resolves the files; the table's name is no longer needed
    spark.sql(f"DROP TABLE {name}")
    return df
