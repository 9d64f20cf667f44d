"""Ordered operations that stay distributed when one group is huge.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task. When a single key can hold a large share of the rows (a shared guest
account, say), that task becomes the whole job. The operators here instead
range-partition on the full sort order, so a hot key is cut across many
tasks, and then repair the few places where a partition boundary splits a
group. The repair data is one row per partition, so its size is bounded by
the partition count, not by the data.

* ``global_row_number``: 1-based position of every row under a total order.
* ``with_previous``: each row joined with the row just before it in its group.
* ``with_latest``: each row joined with its group's latest known value so far.
* ``ntile_from_rank``: the ``ntile(k)`` bucket of a 1-based rank out of ``n``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.session import checkpoint_root

_PID = "_part"
_POS = "_pos"


def _partitions(spark: SparkSession, n: int | None) -> int:
    if n:
        return n
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def _range_sorted(df: DataFrame, order: Sequence[Column], n: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, tagged with partition and position.

    ``monotonically_increasing_id`` is the partition id in the upper bits and
    the row's position within the partition in the lower 33 bits, which after
    ``sortWithinPartitions`` is the row's local rank.

    The result is checkpointed to the shared checkpoint folder: range bounds
    come from a sample whose outcome depends on the order in which shuffled
    rows arrive, so the callers' several reads of the tagged rows must see one
    materialised copy rather than recompute it.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = _partitions(spark, n)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = (ranged.withColumn("_mid", mid)
              .withColumn(_PID, F.shiftright(F.col("_mid"), 33))
              .withColumn(_POS, F.col("_mid") - F.shiftleft(F.col(_PID), 33))
              .drop("_mid"))
    return tagged.checkpoint(eager=True)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      total: str | None = None, n_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``order``.

    ``order`` must be a total order (break ties with a unique column) for the
    numbering to be reproducible. If ``total`` is given, the row count is
    added under that name as well.
    """
    tagged = _range_sorted(df, order, n_partitions)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the count of rows in all earlier partitions.
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID,
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"),
                            F.sum("_n").over(Window.partitionBy()).alias("_total"))
    out = (tagged.join(F.broadcast(offsets), _PID)
           .withColumn(name, F.col("_offset") + F.col(_POS) + 1))
    if total:
        out = out.withColumn(total, F.col("_total"))
    return out.drop(_PID, _POS, "_offset", "_total")


def ntile_from_rank(rank: Column, n: Column, k: int) -> Column:
    """Bucket 1..k of a 1-based ``rank`` out of ``n`` rows, as ``ntile(k)`` numbers it:
    bucket sizes differ by at most one and the larger buckets come first."""
    q = F.floor(n / k)
    m = n - q * k
    big = m * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1) \
        .otherwise(m + F.floor((rank - big - 1) / F.greatest(q, F.lit(1))) + 1).cast("int")


def with_previous(df: DataFrame, group: str, order: Sequence[str], carry: Sequence[str],
                  prefix: str = "prev_", n_partitions: int | None = None) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the value on the previous row of
    the same ``group`` under ``order`` (null on a group's first row).

    ``(group, *order)`` must identify rows uniquely.
    """
    keys = [group, *order]
    tagged = _range_sorted(df, [F.col(k) for k in keys], n_partitions)
    w = Window.partitionBy(_PID, group).orderBy(*order)
    local = tagged.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in carry],
                          (F.row_number().over(w) == 1).alias("_first"))
    # The last row of each non-empty partition, and for each partition the last
    # row of the partition before it.
    last = (tagged.groupBy(_PID)
            .agg(F.max(F.struct(*[F.col(k) for k in keys], *[F.col(c).alias("v_" + c) for c in carry]))
                 .alias("_last")))
    before = last.select(_PID, F.lag("_last").over(Window.orderBy(_PID)).alias("_before"))
    joined = local.join(F.broadcast(before), _PID, "left")
    fix = F.col("_first") & (F.col(f"_before.{group}") == F.col(group))
    cols = [F.when(fix, F.col(f"_before.v_{c}")).otherwise(F.col(prefix + c)).alias(prefix + c)
            for c in carry]
    return joined.select(*[F.col(c) for c in df.columns], *cols)


def with_latest(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str,
                n_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the last non-null ``value`` of the same group up to and including each row.

    With events and questions in one table this is an as-of join: neither a
    group with many events nor one with many questions lands in one task, and
    no pair of them is ever emitted.
    """
    keys = [*group, *order]
    tagged = _range_sorted(df, [F.col(k) for k in keys], n_partitions)
    so_far = Window.partitionBy(_PID, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn(name, F.last(value, ignorenulls=True).over(so_far))
    # The last known value of each partition, carried on to the partitions after it.
    known = tagged.groupBy(_PID).agg(
        F.max(F.when(F.col(value).isNotNull(), F.struct(*keys, F.col(value).alias("_value")))).alias("_last"))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    before = known.select(_PID, F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    same = F.lit(True)
    for g in group:
        same = same & (F.col(f"_before.{g}") == F.col(g))
    return local.join(F.broadcast(before), _PID, "left").select(
        *df.columns, F.coalesce(name, F.when(same, F.col("_before._value"))).alias(name))
