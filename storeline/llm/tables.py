"""Shared table helpers: written intermediate tables, hash folds, labelled samples."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.session import checkpoint_root


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage: what follows reads the files, which outlive executors.
    """
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession, size: str = "4m") -> None:
    """Hand rows to Python tasks in Arrow batches of about ``size`` bytes, unless the session has its own limit.

    A task holds several copies of a batch, in the JVM and in Python. With whole
    texts, Spark's default of 64 MB takes hundreds of MB of an executor's memory.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(limit, spark.conf.get(limit, size))


def id_set(ids: DataFrame, broadcast_up_to: int = 1_000_000) -> DataFrame:
    """Distinct ids for a semi or anti join: broadcast if counted to be few (8 bytes each), else shuffled."""
    ids = stored(ids.distinct())
    return F.broadcast(ids) if ids.count() <= broadcast_up_to else ids


def fold(doc_id: Column, folds: int) -> Column:
    """crc32 of the id's decimal text modulo ``folds``; null for a null id."""
    return F.crc32(doc_id.cast("string")) % F.lit(folds)


def held_out(doc_id: Column, folds: int, held: int) -> Column:
    """True where a row is kept from learning; a row without an id always is."""
    return F.coalesce(fold(doc_id, folds) == held, F.lit(True))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, *, folds: int, held: int,
                   limit: int) -> DataFrame:
    """At most ``limit`` labelled documents outside the held-out fold: text, label.

    Ids are drawn by hash, so the choice depends neither on partitioning nor
    on text. A document with several label rows counts as 1 if any says 1.
    The drawn ids (12 bytes each, ``limit`` at most) are broadcast.
    """
    drawn = (labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"), folds, held))
             .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return (documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("text", "label"))
