"""Grouping and ranking with the shop reports' rules.

* A row whose group key is null is dropped before grouping.
* A sum skips nulls, and a group whose values are all null sums to 0.
* Top-1 per group keeps exactly one row: the largest measure, ties going to
  the label that sorts first in binary (code point) order.

Aggregations are expressed with ``groupBy().agg()`` so Spark runs them as a
partial (map-side) aggregate followed by a final one: a hot key costs one
partial row per input partition, never a hot shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_or_zero(c: str | Column) -> Column:
    """Sum skipping nulls; 0 (of the sum's type) when every value is null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0))


def keys_present(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``keys``."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df if cond is None else df.where(cond)


def grouped_sum(df: DataFrame, keys: Sequence[str], measure: str, alias: str | None = None) -> DataFrame:
    """Per non-null key: the null-skipping, zero-defaulting sum of ``measure``."""
    return (keys_present(df, keys)
            .groupBy(*keys)
            .agg(sum_or_zero(measure).alias(alias or measure)))


def top_per_group(df: DataFrame, group: Sequence[str] | str, measure: str, label: str) -> DataFrame:
    """One row per group: largest ``measure``, ties to the smallest ``label``.

    ``row_number() == 1`` is planned as a window group limit, so each task keeps
    only its local leader per group before the rows are shuffled.
    """
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc_nulls_last(), F.col(label).asc())
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def top_n_per_group(df: DataFrame, group: Sequence[str] | str, order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered 1..n."""
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))
