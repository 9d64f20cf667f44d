"""Approximate aggregates and sampling.

Sketches merge across partitions, so each task summarises its rows and only
the small sketches are shuffled: HyperLogLog for distinct counts and a
Greenwald-Khanna summary (``percentile_approx``) for quantiles. Sampling is
a per-row hash test, so it does not depend on how the data is partitioned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(c: str | Column, lg_config_k: int = 14) -> Column:
    """HyperLogLog estimate of the distinct non-null values (about 0.8% error at k=14)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))


def approx_quantiles(df: DataFrame, value: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row per ``q``: an order statistic whose rank error is at most about 1/accuracy."""
    qs = list(qs)
    summary = df.agg(F.percentile_approx(value, qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return summary.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.value").cast("double").alias("value"))


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys on more than ``share`` of all rows, with their row counts.

    Counts are exact: a grouped count is a partial aggregate in every task, so
    only one row per distinct key and task is shuffled. The total is a scalar
    subquery, evaluated once.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > F.lit(share) * total)


def _uniform(seed: int, cols: Sequence[str]) -> Column:
    """A reproducible uniform number in [0, 1) from a hash of the row's key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.abs(h % F.lit(1 << 52))).cast("double") / float(1 << 52)


def stratified_sample(df: DataFrame, stratum: str, key: Sequence[str], fraction: float,
                      seed: int = 42, fractions: Mapping[str, float] | None = None) -> DataFrame:
    """Bernoulli sample within each stratum: every row of a stratum has the same
    chance (``fractions`` per stratum, else ``fraction``); the decision is a
    hash of the seed and the row's key, so a rerun gives the same sample."""
    chance: Column = F.lit(float(fraction))
    for value, f in (fractions or {}).items():
        chance = F.when(F.col(stratum) == F.lit(value), F.lit(float(f))).otherwise(chance)
    return df.where(_uniform(seed, key) < chance)
