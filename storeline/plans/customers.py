"""Customer analytics: lifetime value, RFM scores, order gaps, cohorts,
repeat purchases, favourite categories, a 360 summary and namesakes.

Work is aggregated per customer id before any join with the customer table,
so the shared guest account (or any hot customer) reaches a join as a single
row. Ordered per-customer work goes through ``operators.ranking`` so that a
hot customer is split across tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.columns import (COMPLETE, full_name, month_text, normalised_name_part, ntz,
                                         status_is, whole_days_between, whole_seconds_between)
from storeline.operators.grouping import sum_or_zero, top_per_group
from storeline.operators.model import lines_with_products, order_lines
from storeline.operators.ranking import global_row_number, ntile_from_rank, with_previous


def _completed_orders(orders: DataFrame) -> DataFrame:
    return orders.where(status_is(COMPLETE) & F.col("order_customer_id").isNotNull())


def _order_values(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per completed order with lines: customer, date, line count and value."""
    lines = order_lines(_completed_orders(orders).select("order_id", "order_customer_id",
                                                         "order_date"),
                        order_items.select("order_item_order_id", "order_item_subtotal"))
    return (lines.groupBy("order_id", "order_customer_id", "order_date")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("order_item_subtotal").alias("value")))


def customer_lifetime_value(orders, order_items) -> DataFrame:
    per_order = _order_values(orders, order_items)
    return (per_order.groupBy(F.col("order_customer_id").alias("customer_id"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("n_lines").alias("n_lines"),
                 sum_or_zero("value").cast("decimal(28,2)").alias("revenue"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def customer_rfm(orders, order_items, as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary value with quintile scores (5 best).

    Quintiles are computed from a distributed global rank rather than a
    single-partition ``ntile`` window, so the customer count is not limited by
    one task.
    """
    per_order = _order_values(orders.where(F.col("order_date").isNotNull()), order_items)
    rfm = (per_order.groupBy(F.col("order_customer_id").alias("customer_id"))
           .agg(F.max("order_date").alias("_last"),
                F.count(F.lit(1)).alias("frequency"),
                F.sum("value").cast("decimal(28,2)").alias("monetary"))
           .withColumn("recency_days",
                       whole_days_between(F.col("_last"), ntz(as_of)))
           .drop("_last"))
    orders_for = {
        "r_score": [F.col("recency_days").asc(), F.col("customer_id").asc()],
        "f_score": [F.col("frequency").desc(), F.col("customer_id").asc()],
        "m_score": [F.col("monetary").desc_nulls_last(), F.col("customer_id").asc()],
    }
    scored = rfm
    for score, order in orders_for.items():
        ranked = global_row_number(scored, order, name="_rank", total="_n")
        scored = ranked.withColumn(score, (6 - ntile_from_rank(F.col("_rank"), F.col("_n"), 5))
                                   .cast("int")).drop("_rank", "_n")
    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def customer_order_gaps(orders) -> DataFrame:
    """Each order with the same customer's previous order and the seconds since it."""
    base = (orders.where(F.col("order_customer_id").isNotNull() & F.col("order_date").isNotNull())
            .select(F.col("order_customer_id").alias("customer_id"), "order_id", "order_date"))
    prev = with_previous(base, "customer_id", ["order_date", "order_id"],
                         ["order_id", "order_date"])
    return prev.select("customer_id", "order_id", "order_date", "prev_order_id",
                       whole_seconds_between(F.col("prev_order_date"), F.col("order_date"))
                       .alias("gap_seconds"))


def _active_months(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    done = _completed_orders(orders).where(F.col("order_date").isNotNull())
    active = (done.select(F.col("order_customer_id").alias("customer_id"),
                          F.date_trunc("month", "order_date").alias("month_start"))
              .distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month_start").alias("cohort_start"))
    return active, cohorts


def cohort_retention(orders) -> DataFrame:
    active, cohorts = _active_months(orders)
    joined = active.join(cohorts, "customer_id")
    months_since = (F.months_between(F.col("month_start"), F.col("cohort_start"))).cast("int")
    return (joined.groupBy(month_text("cohort_start").alias("cohort_month"),
                           months_since.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("n_customers")))


def new_vs_returning_customers(orders) -> DataFrame:
    active, cohorts = _active_months(orders)
    joined = active.join(cohorts, "customer_id")
    is_new = F.col("month_start") == F.col("cohort_start")
    return (joined.groupBy(month_text("month_start").alias("month"))
            .agg(F.count(F.when(is_new, 1)).alias("n_new"),
                 F.count(F.when(~is_new, 1)).alias("n_returning")))


def repeat_purchase_rate(orders, order_items) -> DataFrame:
    lines = order_lines(_completed_orders(orders).select("order_id", "order_customer_id"),
                        order_items.select("order_item_order_id", "order_item_product_id"))
    per_pair = (lines.groupBy("order_item_product_id", "order_customer_id")
                .agg(F.count_distinct("order_id").alias("n_orders")))
    return (per_pair.groupBy(F.col("order_item_product_id").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.count(F.when(F.col("n_orders") >= 2, 1)).alias("n_repeat_customers"))
            .withColumn("repeat_rate", F.col("n_repeat_customers") / F.col("n_customers")))


def favorite_category_per_customer(orders, order_items, products, categories) -> DataFrame:
    lines = order_lines(_completed_orders(orders).select("order_id", "order_customer_id"),
                        order_items.select("order_item_order_id", "order_item_product_id",
                                           "order_item_quantity"))
    hierarchy = (products.select("product_id", "product_category_id"),
                 categories.select("category_id"))
    units = (lines_with_products(lines, *hierarchy)
             .groupBy(F.col("order_customer_id").alias("customer_id"), "category_id")
             .agg(sum_or_zero("order_item_quantity").alias("units")))
    return top_per_group(units, "customer_id", "units", "category_id") \
        .select("customer_id", "category_id", "units")


def customer_360(customers, orders, order_items, product_reviews) -> DataFrame:
    """One row per customer; every aggregate is per customer id, then left-joined."""
    per_customer = (orders.where(F.col("order_customer_id").isNotNull())
                    .groupBy(F.col("order_customer_id").alias("customer_id"))
                    .agg(F.count(F.lit(1)).alias("n_orders"),
                         F.count(F.when(status_is(COMPLETE), 1)).alias("n_completed"),
                         F.max("order_date").alias("last_order_date")))
    revenue = (_order_values(orders, order_items)
               .groupBy(F.col("order_customer_id").alias("customer_id"))
               .agg(F.sum("value").alias("revenue")))
    reviews = (product_reviews.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_reviews")))
    base = customers.select("customer_id", full_name().alias("full_name"))
    joined = (base.join(per_customer, "customer_id", "left")
              .join(revenue, "customer_id", "left")
              .join(reviews, "customer_id", "left"))
    return joined.select(
        "customer_id", "full_name",
        F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
        F.coalesce("n_completed", F.lit(0)).alias("n_completed"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        "last_order_date",
        F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"))


def namesake_customers(customers) -> DataFrame:
    """Customers whose names agree once case, spacing and accent encoding are ignored."""
    named = customers.where(F.col("customer_fname").isNotNull() & F.col("customer_lname").isNotNull())
    norm = F.concat(normalised_name_part("customer_fname"), F.lit(" "),
                    normalised_name_part("customer_lname"))
    return (named.groupBy(norm.alias("norm_name"))
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.count_distinct(full_name()).alias("n_spellings"),
                 F.min("customer_id").alias("min_customer_id"))
            .where(F.col("n_customers") >= 2))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL.

_ORDER_VALUES = """
SELECT order_id, order_customer_id, order_date, count(*) AS n_lines, sum(order_item_subtotal) AS value
FROM retail_orders JOIN order_items ON order_id = order_item_order_id
WHERE order_status = 'COMPLETE' AND order_customer_id IS NOT NULL
GROUP BY 1, 2, 3
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT order_customer_id AS customer_id, count(*) AS n_orders, sum(n_lines) AS n_lines,
       coalesce(sum(value), 0) AS revenue, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM ({_ORDER_VALUES}) o GROUP BY 1
"""

CUSTOMER_RFM_SQL = f"""
WITH c AS (
  SELECT order_customer_id AS customer_id,
         CAST(floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(max(order_date)))
                    / 86400000000.0) AS INTEGER) AS recency_days,
         count(*) AS frequency, sum(value) AS monetary
  FROM ({_ORDER_VALUES}) o WHERE order_date IS NOT NULL GROUP BY 1)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(6 - ntile(5) OVER (ORDER BY recency_days, customer_id) AS INTEGER) AS r_score,
       CAST(6 - ntile(5) OVER (ORDER BY frequency DESC, customer_id) AS INTEGER) AS f_score,
       CAST(6 - ntile(5) OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS INTEGER) AS m_score
FROM c
"""

CUSTOMER_ORDER_GAPS_SQL = """
SELECT order_customer_id AS customer_id, order_id, order_date,
       lag(order_id) OVER w AS prev_order_id,
       CAST(floor((epoch_us(order_date) - epoch_us(lag(order_date) OVER w)) / 1000000.0) AS BIGINT)
           AS gap_seconds
FROM retail_orders
WHERE order_customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW w AS (PARTITION BY order_customer_id ORDER BY order_date, order_id)
"""

_ACTIVE = """
WITH a AS (SELECT DISTINCT order_customer_id AS customer_id, date_trunc('month', order_date) AS m
           FROM retail_orders
           WHERE order_status = 'COMPLETE' AND order_customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cm FROM a GROUP BY 1)
"""

COHORT_RETENTION_SQL = f"""
{_ACTIVE}
SELECT strftime(cm, '%Y-%m') AS cohort_month,
       CAST((year(m) - year(cm)) * 12 + month(m) - month(cm) AS INTEGER) AS months_since,
       count(*) AS n_customers
FROM a JOIN c USING (customer_id) GROUP BY 1, 2
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = f"""
{_ACTIVE}
SELECT strftime(m, '%Y-%m') AS month, count(*) FILTER (WHERE m = cm) AS n_new,
       count(*) FILTER (WHERE m <> cm) AS n_returning
FROM a JOIN c USING (customer_id) GROUP BY 1
"""

REPEAT_PURCHASE_RATE_SQL = """
SELECT product_id, count(*) AS n_customers, count(*) FILTER (WHERE n >= 2) AS n_repeat_customers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM (SELECT order_item_product_id AS product_id, order_customer_id, count(DISTINCT order_id) AS n
      FROM retail_orders JOIN order_items ON order_id = order_item_order_id
      WHERE order_status = 'COMPLETE' AND order_customer_id IS NOT NULL GROUP BY 1, 2) p
GROUP BY 1
"""

FAVORITE_CATEGORY_PER_CUSTOMER_SQL = """
SELECT customer_id, category_id, units FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY units DESC, category_id) AS rn
  FROM (SELECT order_customer_id AS customer_id, category_id,
               coalesce(sum(order_item_quantity), 0) AS units
        FROM retail_orders JOIN order_items ON order_id = order_item_order_id
        JOIN products ON order_item_product_id = product_id
        JOIN categories ON product_category_id = category_id
        WHERE order_status = 'COMPLETE' AND order_customer_id IS NOT NULL GROUP BY 1, 2) u) r
WHERE rn = 1
"""

CUSTOMER_360_SQL = """
SELECT c.customer_id, customer_fname || ' ' || customer_lname AS full_name,
       coalesce(o.n_orders, 0) AS n_orders, coalesce(o.n_completed, 0) AS n_completed,
       coalesce(r.revenue, 0) AS revenue, o.last_order_date, coalesce(v.n_reviews, 0) AS n_reviews
FROM customers c
LEFT JOIN (SELECT order_customer_id, count(*) AS n_orders,
                  count(*) FILTER (WHERE order_status = 'COMPLETE') AS n_completed,
                  max(order_date) AS last_order_date
           FROM retail_orders GROUP BY 1) o ON o.order_customer_id = c.customer_id
LEFT JOIN (SELECT order_customer_id, sum(order_item_subtotal) AS revenue
           FROM retail_orders JOIN order_items ON order_id = order_item_order_id
           WHERE order_status = 'COMPLETE' GROUP BY 1) r ON r.order_customer_id = c.customer_id
LEFT JOIN (SELECT customer_id, count(*) AS n_reviews FROM product_reviews GROUP BY 1) v
       ON v.customer_id = c.customer_id
"""

NAMESAKE_CUSTOMERS_SQL = r"""
WITH n AS (
  SELECT customer_id, customer_fname || ' ' || customer_lname AS raw,
         lower(regexp_replace(regexp_replace(nfc_normalize(customer_fname), '^\s+|\s+$', '', 'g'),
                              '\s+', ' ', 'g'))
         || ' ' ||
         lower(regexp_replace(regexp_replace(nfc_normalize(customer_lname), '^\s+|\s+$', '', 'g'),
                              '\s+', ' ', 'g')) AS norm_name
  FROM customers WHERE customer_fname IS NOT NULL AND customer_lname IS NOT NULL)
SELECT norm_name, count(*) AS n_customers, count(DISTINCT raw) AS n_spellings,
       min(customer_id) AS min_customer_id
FROM n GROUP BY 1 HAVING count(*) >= 2
"""
