"""Change data: applying the order change log, status history, and a slowly
changing (type 2) customer dimension.

The change log holds one row per committed change (``seq`` orders changes;
a repeated delivery is an identical copy). The latest change of a key is
found with ``max(struct(seq, ...))``, an aggregate with a map-side phase, so
neither copies nor a key with many changes concentrate in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions.columns import micros_between, ntz
from storeline.operators.ranking import with_previous

AFTER_IMAGE = ("order_date", "order_customer_id", "order_status")


def latest_changes(updates: DataFrame, key: str = "order_id",
                   values: Sequence[str] = ("op", *AFTER_IMAGE, "changed_at")) -> DataFrame:
    """The highest-``seq`` change of every key: ``key, seq`` and ``values``."""
    best = F.max(F.struct(F.col("seq"), *[F.col(v) for v in values])).alias("_last")
    return (updates.groupBy(key).agg(best)
            .select(key, "_last.seq", *[F.col(f"_last.{v}").alias(v) for v in values]))


def apply_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Current orders: the snapshot with every order's latest change applied.

    A latest change ``d`` removes the order; ``c`` or ``u`` sets its after-image
    (nulls included). Orders without changes keep their values and a null
    ``last_seq``; orders known only from the log appear unless deleted.
    """
    last = latest_changes(updates, values=("op", *AFTER_IMAGE)).select(
        "order_id", F.col("seq").alias("last_seq"), F.col("op").alias("_op"),
        *[F.col(c).alias(f"_new_{c}") for c in AFTER_IMAGE])
    merged = orders.join(last, "order_id", "full_outer")
    changed = F.col("last_seq").isNotNull()
    return (merged.where(~changed | (F.col("_op") != "d"))
            .select("order_id",
                    *[F.when(changed, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                      for c in AFTER_IMAGE],
                    "last_seq"))


def order_status_history(updates: DataFrame) -> DataFrame:
    """Validity interval of every status an order had.

    Each ``c``/``u`` change is valid from its ``changed_at`` until the next
    change of the same order by ``seq`` (whatever its op), or is current.
    The next change is found on the reversed order with the distributed
    ``with_previous``, so an order with a huge history is still split.
    """
    distinct = updates.dropDuplicates(["seq"]).select(
        "order_id", "seq", "op", "order_status", "changed_at",
        (-F.col("seq")).alias("_rev"))
    nxt = with_previous(distinct, "order_id", ["_rev"], ["changed_at"], prefix="next_")
    return (nxt.where(F.col("op").isin("c", "u"))
            .select("order_id", "seq", "order_status",
                    F.col("changed_at").alias("valid_from"),
                    F.col("next_changed_at").alias("valid_to"),
                    F.col("next_changed_at").isNull().alias("is_current")))


FULFILLED = ("COMPLETE", "CLOSED")


def _fulfilments(updates: DataFrame) -> DataFrame:
    """order_date and hours until the first COMPLETE or CLOSED change of every dated order."""
    done = updates.where(F.col("op").isin("c", "u") & F.col("order_status").isin(*FULFILLED))
    first = (done.groupBy("order_id").agg(F.min(F.struct("seq", "changed_at", "order_date")).alias("_f"))
             .select("_f.changed_at", "_f.order_date").where(F.col("order_date").isNotNull()))
    return first.select("order_date", (micros_between("order_date", "changed_at") / F.lit(3_600_000_000)).alias("hours"))


def fulfilment_time_by_month(updates: DataFrame) -> DataFrame:
    """Hours from order date to the first COMPLETE or CLOSED change, per order month.

    For every order whose change log reaches a fulfilled status, the first such
    change (lowest ``seq``) gives the fulfilment time and the order date of its
    after-image; orders are grouped by that date's month.
    """
    first = _fulfilments(updates)
    return (first.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_orders"), F.avg("hours").alias("avg_hours"),
                 F.max("hours").alias("max_hours")))


def fulfilment_time_percentiles(updates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of the hours from order to fulfilment, per order month.

    Percentiles are hours of real orders, at most ``1 / accuracy`` off in rank.
    """
    month = F.date_format("order_date", "yyyy-MM").alias("order_month")
    return (_fulfilments(updates).groupBy(month)
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("_hours"))
            .select("order_month", "n_orders", F.col("_hours")[0].alias("median_hours"),
                    F.col("_hours")[1].alias("p90_hours")))


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def scd2_merge(dimension: DataFrame, snapshot: DataFrame, key: str, attributes: Sequence[str],
               snapshot_time: dt.datetime) -> DataFrame:
    """Merge a new snapshot into a type-2 dimension and return the whole dimension.

    ``dimension`` has the key, the attributes and ``valid_from, valid_to,
    is_current``. A current row whose attributes differ (null-safe) is closed
    at ``snapshot_time`` and a new current row opened; keys new in the
    snapshot get a current row; keys gone from it have their current row
    closed; unchanged keys and closed history rows are kept as they are.
    Merging the same snapshot again changes nothing.
    """
    at = ntz(snapshot_time)
    cols = [key, *attributes, "valid_from", "valid_to", "is_current"]
    history = dimension.where(~F.col("is_current")).select(*cols)
    current = dimension.where(F.col("is_current")).select(*cols)
    snap = snapshot.select(key, *[F.col(a).alias(f"_s_{a}") for a in attributes],
                           F.lit(True).alias("_in_snapshot"))
    joined = current.join(snap, key, "full_outer")
    in_dim = F.col("is_current").isNotNull()
    in_snap = F.col("_in_snapshot").isNotNull()
    changed = F.lit(False)
    for a in attributes:
        changed = changed | _differs(F.col(a), F.col(f"_s_{a}"))
    close = in_dim & (~in_snap | changed)
    kept_or_closed = joined.where(in_dim).select(
        key, *attributes, "valid_from",
        F.when(close, at).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(close, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"))
    opened = joined.where(in_snap & (~in_dim | changed)).select(
        key, *[F.col(f"_s_{a}").alias(a) for a in attributes],
        at.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"))
    return history.unionByName(kept_or_closed).unionByName(opened)


def replace_dimension(spark: SparkSession, table: str, merged: DataFrame) -> DataFrame:
    """Write a merged dimension back over its catalog table, staged first."""
    from storeline.sinks.warehouse import stage_rows

    staged = stage_rows(spark, merged, "dimension")
    if spark.catalog.tableExists(table):
        staged.write.insertInto(table, overwrite=True)
    else:
        staged.write.format("parquet").saveAsTable(table)
    return spark.table(table)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL.

APPLY_ORDER_UPDATES_SQL = """
WITH last AS (
  SELECT order_id, max(seq) AS last_seq FROM order_updates GROUP BY 1),
ch AS (
  SELECT DISTINCT u.order_id, u.seq, u.op, u.order_date, u.order_customer_id, u.order_status
  FROM order_updates u JOIN last ON u.order_id = last.order_id AND u.seq = last.last_seq)
SELECT coalesce(ch.order_id, o.order_id) AS order_id,
       CASE WHEN ch.seq IS NULL THEN o.order_date ELSE ch.order_date END AS order_date,
       CASE WHEN ch.seq IS NULL THEN o.order_customer_id ELSE ch.order_customer_id END
           AS order_customer_id,
       CASE WHEN ch.seq IS NULL THEN o.order_status ELSE ch.order_status END AS order_status,
       ch.seq AS last_seq
FROM retail_orders o FULL OUTER JOIN ch ON o.order_id = ch.order_id
WHERE ch.seq IS NULL OR ch.op <> 'd'
"""

ORDER_STATUS_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_updates),
h AS (SELECT order_id, seq, op, order_status, changed_at,
             lead(changed_at) OVER (PARTITION BY order_id ORDER BY seq) AS valid_to
      FROM d)
SELECT order_id, seq, order_status, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM h WHERE op IN ('c', 'u')
"""

FULFILMENT_TIME_BY_MONTH_SQL = """
WITH f AS (
  SELECT order_id, changed_at AS fulfilled_at, order_date,
         row_number() OVER (PARTITION BY order_id ORDER BY seq) AS rn
  FROM order_updates
  WHERE op IN ('c', 'u') AND order_status IN ('COMPLETE', 'CLOSED'))
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS n_orders,
       avg((epoch_us(fulfilled_at) - epoch_us(order_date)) / 3600000000.0) AS avg_hours,
       max((epoch_us(fulfilled_at) - epoch_us(order_date)) / 3600000000.0) AS max_hours
FROM f WHERE rn = 1 AND order_date IS NOT NULL GROUP BY 1
"""
