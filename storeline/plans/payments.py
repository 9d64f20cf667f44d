"""Payments and site visits behind the shop's completed orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.functions.columns import COMPLETE
from storeline.operators.model import orders_with_status
from storeline.operators.ranking import with_latest


def _money(value: Column | str) -> Column:
    """A sum of money, 0.00 where there was nothing to add up."""
    return F.coalesce(value, F.lit(0)).cast("decimal(28,2)")


def reconcile_payments(orders: DataFrame, order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Completed orders whose payments less refunds differ from the cost of their lines.

    order_id, order_total, net_paid, difference. Lines that were extracted twice
    count once. Both sides are added up per order before they meet.
    """
    lines = order_items.select("order_item_order_id", "order_item_id", "order_item_subtotal").distinct()
    total = lines.groupBy(F.col("order_item_order_id").alias("order_id")).agg(F.sum("order_item_subtotal").alias("_total"))
    signed = F.when(F.col("outcome") == "paid", F.col("amount")).when(F.col("outcome") == "refunded", -F.col("amount"))
    paid = payments.where(F.col("outcome").isin("paid", "refunded")).groupBy("order_id").agg(F.sum(signed).alias("_paid"))
    done = orders_with_status(orders, COMPLETE).select("order_id")
    both = done.join(total, "order_id", "left").join(paid, "order_id", "left").select(
        "order_id", _money("_total").alias("order_total"), _money("_paid").alias("net_paid"))
    return both.withColumn("difference", (F.col("net_paid") - F.col("order_total")).cast("decimal(28,2)")).where("difference <> 0")


def payments_without_order(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments, unchanged, that name no order or one that doesn't exist."""
    return payments.join(orders.select("order_id"), "order_id", "left_anti").select(*payments.columns)


def revenue_by_visit_channel(orders: DataFrame, order_items: DataFrame, visits: DataFrame, hours: int = 720) -> DataFrame:
    """Completed orders and their revenue by the channel of the customer's last visit before.

    A visit counts for ``hours``; orders without one have a null channel.
    Visits and orders stand in one order of customer and time, in which each order
    looks back at the last visit, so no customer's visits and orders are paired.
    """
    channel = F.regexp_replace(F.lower("channel"), r"^\s+|\s+$", "")
    seen = visits.select(F.col("customer_id").alias("_customer"), F.col("started_at").alias("_at"), F.lit(0).alias("_kind"),
                         F.col("visit_id").alias("_id"), F.struct(channel.alias("channel"), "started_at").alias("_visit"))
    done = orders_with_status(orders, COMPLETE).select(
        F.col("order_customer_id").alias("_customer"), F.col("order_date").alias("_at"), F.lit(1).alias("_kind"),
        F.col("order_id").alias("_id"), F.lit(None).cast(seen.schema["_visit"].dataType).alias("_visit"))
    known = F.col("_customer").isNotNull() & F.col("_at").isNotNull()
    asked = with_latest(seen.where(known & (F.col("_visit.channel") != "")).unionByName(done.where(known)),
                        ["_customer"], ["_at", "_kind", "_id"], "_visit", "_last")
    recent = F.col("_last.started_at") >= F.col("_at") - F.make_interval(hours=F.lit(hours))
    credited = asked.where("_kind = 1").select("_id", F.when(recent, F.col("_last.channel")).alias("channel")).unionByName(
        done.where(~known).select("_id", F.lit(None).cast("string").alias("channel")))
    value = order_items.groupBy(F.col("order_item_order_id").alias("_id")).agg(F.sum("order_item_subtotal").alias("_value"))
    return credited.join(value, "_id", "left").groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_orders"), _money(F.sum("_value")).alias("revenue"))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL.

RECONCILE_PAYMENTS_SQL = """
WITH t AS (SELECT order_item_order_id AS order_id, sum(order_item_subtotal) AS v
           FROM (SELECT DISTINCT order_item_order_id, order_item_id, order_item_subtotal FROM order_items) l GROUP BY 1),
p AS (SELECT order_id, sum(CASE outcome WHEN 'paid' THEN amount ELSE -amount END) AS v
      FROM order_payments WHERE outcome IN ('paid', 'refunded') GROUP BY 1)
SELECT o.order_id, coalesce(t.v, 0) AS order_total, coalesce(p.v, 0) AS net_paid, coalesce(p.v, 0) - coalesce(t.v, 0) AS difference
FROM retail_orders o LEFT JOIN t ON t.order_id = o.order_id LEFT JOIN p ON p.order_id = o.order_id
WHERE order_status = 'COMPLETE' AND coalesce(p.v, 0) <> coalesce(t.v, 0)
"""

REVENUE_BY_VISIT_CHANNEL_SQL = r"""
WITH v AS (SELECT *, regexp_replace(lower(channel), '^\s+|\s+$', '', 'g') AS c FROM site_visits),
o AS (SELECT order_id, (SELECT v.c FROM v WHERE v.customer_id = order_customer_id AND v.c <> ''
                        AND v.started_at BETWEEN order_date - INTERVAL 720 HOUR AND order_date
                        ORDER BY v.started_at DESC, v.visit_id DESC LIMIT 1) AS channel
      FROM retail_orders WHERE order_status = 'COMPLETE'),
i AS (SELECT order_item_order_id, sum(order_item_subtotal) AS s FROM order_items GROUP BY 1)
SELECT channel, count(*) AS n_orders, coalesce(sum(s), 0) AS revenue
FROM o LEFT JOIN i ON order_item_order_id = order_id GROUP BY 1
"""
