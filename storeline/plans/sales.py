"""Sales analytics over completed orders: revenue by day, department, category,
product, state and month, running totals, moving averages and order mixes.

Money is summed as decimal (the sum of decimal(18,2) is decimal(28,2)), so
results do not depend on partitioning. Every ``*_SQL`` constant is the same
result in DuckDB SQL over the source tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.columns import (COMPLETE, calendar_day, day_of_week, month_text, ntz,
                                         status_is, whole_days_between)
from storeline.operators.grouping import sum_or_zero, top_n_per_group
from storeline.operators.model import lines_with_products, order_lines, order_lines_to_group

OPEN_STATUSES = ("PENDING", "PENDING_PAYMENT", "PROCESSING", "PAYMENT_REVIEW", "ON_HOLD")


def _completed(orders: DataFrame, items: DataFrame, order_cols=(), item_cols=()) -> DataFrame:
    o = orders.where(status_is(COMPLETE)).select("order_id", *order_cols)
    i = items.select("order_item_order_id", *item_cols)
    return order_lines(o, i)


def _names_hierarchy(products, categories, departments) -> tuple[DataFrame, ...]:
    return (products.select("product_id", "product_category_id"),
            categories.select("category_id", "category_department_id",
                              "category_name"),
            departments.select("department_id", "department_name"))


def revenue_by_department_day(orders, order_items, products, categories, departments) -> DataFrame:
    lines = _completed(orders, order_items, ["order_date"],
                       ["order_item_product_id", "order_item_quantity", "order_item_subtotal"])
    joined = lines_with_products(lines, *_names_hierarchy(products, categories, departments))
    return (joined.where(F.col("order_date").isNotNull() & F.col("department_name").isNotNull())
            .groupBy(calendar_day("order_date").alias("order_day"), "department_name")
            .agg(sum_or_zero("order_item_subtotal").alias("revenue"),
                 sum_or_zero("order_item_quantity").alias("units")))


def revenue_rollup_department_category(orders, order_items, products, categories,
                                       departments) -> DataFrame:
    """Revenue and units per (department, category), per department, and in total."""
    lines = _completed(orders, order_items, [],
                       ["order_item_product_id", "order_item_quantity", "order_item_subtotal"])
    joined = (lines_with_products(lines, *_names_hierarchy(products, categories, departments))
              .where(F.col("department_name").isNotNull() & F.col("category_name").isNotNull()))
    rolled = (joined.rollup("department_name", "category_name")
              .agg(sum_or_zero("order_item_subtotal").alias("revenue"),
                   sum_or_zero("order_item_quantity").alias("units"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "category").when(F.col("_gid") == 1, "department")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "department_name", "category_name", "revenue",
                         "units")


def monthly_revenue_by_category(orders, order_items, products, categories) -> DataFrame:
    lines = _completed(orders, order_items, ["order_date"],
                       ["order_item_product_id", "order_item_subtotal"])
    hierarchy = (products.select("product_id", "product_category_id"),
                 categories.select("category_id", "category_name"))
    joined = lines_with_products(lines, *hierarchy).where(F.col("order_date").isNotNull())
    return (joined.groupBy(month_text("order_date").alias("month"), "category_id")
            .agg(F.any_value("category_name").alias("category_name"),
                 sum_or_zero("order_item_subtotal").alias("revenue"),
                 F.count_distinct("order_id").alias("n_orders")))


def top_products_by_revenue(orders, order_items, products, n: int = 10) -> DataFrame:
    """The ``n`` products with the most completed revenue, ties by product id."""
    lines = _completed(orders, order_items, [], ["order_item_product_id", "order_item_subtotal"])
    per_product = (lines.groupBy("order_item_product_id")
                   .agg(sum_or_zero("order_item_subtotal").alias("revenue")))
    named = per_product.join(products.select("product_id", "product_name"),
                             F.col("order_item_product_id") == F.col("product_id"), "inner")
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    top = named.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "product_id", "product_name", "revenue")


def top_products_per_category(orders, order_items, products, categories, n: int = 3) -> DataFrame:
    lines = _completed(orders, order_items, [], ["order_item_product_id", "order_item_quantity"])
    hierarchy = (products.select("product_id", "product_category_id"),
                 categories.select("category_id"))
    units = (lines_with_products(lines, *hierarchy)
             .groupBy("category_id", "product_id")
             .agg(sum_or_zero("order_item_quantity").alias("units")))
    ranked = top_n_per_group(units, "category_id",
                             [F.col("units").desc(), F.col("product_id").asc()], n)
    return ranked.select("category_id", "rank", "product_id", "units")


def category_share_of_department(units_by_category: DataFrame) -> DataFrame:
    """Each category's share of its department's units (null when the department sold 0)."""
    dept_total = F.sum("order_item_quantity").over(Window.partitionBy("department_name"))
    return units_by_category.select(
        "department_name", "category_name", F.col("order_item_quantity").alias("units"),
        F.when(dept_total != 0, F.col("order_item_quantity") / dept_total).alias("share"))


def revenue_by_state(orders, order_items, customers) -> DataFrame:
    """Revenue, orders and customers per customer state.

    Lines are summed per order, and orders per customer, before the customer
    join, so a hot customer reaches the join as one row.
    """
    lines = _completed(orders, order_items, ["order_customer_id"], ["order_item_subtotal"])
    per_order = (lines.groupBy("order_id", "order_customer_id")
                 .agg(F.sum("order_item_subtotal").alias("order_value")))
    per_customer = (per_order.where(F.col("order_customer_id").isNotNull())
                    .groupBy("order_customer_id")
                    .agg(F.sum("order_value").alias("value"), F.count(F.lit(1)).alias("n_orders")))
    joined = per_customer.join(customers.select("customer_id", "customer_state"),
                               F.col("order_customer_id") == F.col("customer_id"), "inner")
    return (joined.where(F.col("customer_state").isNotNull())
            .groupBy("customer_state")
            .agg(sum_or_zero("value").cast("decimal(28,2)").alias("revenue"),
                 F.sum("n_orders").alias("n_orders"),
                 F.count("customer_id").alias("n_customers")))


def daily_revenue(orders, order_items) -> DataFrame:
    """Completed revenue per calendar day of the order date."""
    lines = _completed(orders.where(F.col("order_date").isNotNull()), order_items, ["order_date"],
                       ["order_item_subtotal"])
    return (lines.groupBy(calendar_day("order_date").alias("order_day"))
            .agg(sum_or_zero("order_item_subtotal").alias("revenue")))


def running_revenue(orders, order_items) -> DataFrame:
    """Daily revenue and its running total.

    The window has no partition key, but its input is one row per calendar
    day, so its size is bounded by the length of the calendar, not the data.
    """
    daily = daily_revenue(orders, order_items)
    w = Window.orderBy("order_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("order_day", "revenue", F.sum("revenue").over(w).alias("cumulative_revenue"))


def revenue_moving_average_7d(orders, order_items) -> DataFrame:
    """Seven-calendar-day moving average of daily revenue, days without sales as 0."""
    daily = daily_revenue(orders, order_items)
    bounds = daily.agg(F.min("order_day").alias("lo"), F.max("order_day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("order_day"))
    filled = (calendar.join(daily, "order_day", "left")
              .select("order_day", F.coalesce("revenue", F.lit(0).cast("decimal(28,2)"))
                      .alias("revenue")))
    w = Window.orderBy("order_day").rowsBetween(-6, Window.currentRow)
    return filled.select("order_day", "revenue",
                         (F.sum("revenue").over(w).cast("double") / 7).alias("avg_7d"))


def weekday_hour_order_counts(orders) -> DataFrame:
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(day_of_week("order_date").alias("day_of_week"),
                     F.hour("order_date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_orders")))


def order_status_funnel_monthly(orders) -> DataFrame:
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(month_text("order_date").alias("month"), "order_status")
            .agg(F.count(F.lit(1)).alias("n_orders")))


def pending_order_aging(orders, order_items, as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Open orders by status and age bucket, with the subtotal they hold."""
    open_orders = orders.where(F.col("order_status").isin(list(OPEN_STATUSES))
                               & F.col("order_date").isNotNull())
    per_order = (order_items.groupBy("order_item_order_id")
                 .agg(F.sum("order_item_subtotal").alias("value")))
    age = whole_days_between(F.col("order_date"), ntz(as_of))
    bucket = (F.when(age <= 7, "0-7").when(age <= 30, "8-30").when(age <= 90, "31-90")
              .otherwise("91+"))
    joined = open_orders.join(per_order, F.col("order_id") == F.col("order_item_order_id"), "left")
    return (joined.groupBy("order_status", bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 sum_or_zero("value").cast("decimal(28,2)").alias("open_value")))


def product_daily_units(orders, order_items) -> DataFrame:
    lines = _completed(orders.where(F.col("order_date").isNotNull()), order_items, ["order_date"],
                       ["order_item_product_id", "order_item_quantity", "order_item_subtotal"])
    return (lines.groupBy(calendar_day("order_date").alias("order_day"),
                          F.col("order_item_product_id").alias("product_id"))
            .agg(sum_or_zero("order_item_quantity").alias("units"),
                 sum_or_zero("order_item_subtotal").alias("revenue")))


def orders_without_lines(orders, order_items) -> DataFrame:
    lonely = orders.join(order_items.select("order_item_order_id"),
                         F.col("order_id") == F.col("order_item_order_id"), "left_anti")
    return lonely.groupBy("order_status").agg(F.count(F.lit(1)).alias("n_orders"))


def basket_size_distribution(orders, order_items) -> DataFrame:
    """Completed orders per basket size (distinct products), with their revenue.

    Every line row counts towards revenue, repeated ones included.
    """
    lines = order_lines_to_group(
        orders.where(status_is(COMPLETE)).select("order_id"),
        order_items.select("order_item_order_id", "order_item_product_id", "order_item_subtotal"))
    per_order = (lines.groupBy("order_id")
                 .agg(F.count_distinct("order_item_product_id").alias("basket_size"),
                      F.sum("order_item_subtotal").alias("value")))
    return (per_order.groupBy("basket_size")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 sum_or_zero("value").cast("decimal(28,2)").alias("revenue")))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL.

_COMPLETED_HIERARCHY = """
FROM retail_orders JOIN order_items ON order_id = order_item_order_id
JOIN products ON order_item_product_id = product_id
JOIN categories ON product_category_id = category_id
JOIN departments ON category_department_id = department_id
WHERE order_status = 'COMPLETE'
"""

REVENUE_BY_DEPARTMENT_DAY_SQL = f"""
SELECT CAST(order_date AS DATE) AS order_day, department_name,
       coalesce(sum(order_item_subtotal), 0) AS revenue, coalesce(sum(order_item_quantity), 0) AS units
{_COMPLETED_HIERARCHY} AND order_date IS NOT NULL AND department_name IS NOT NULL
GROUP BY 1, 2
"""

REVENUE_ROLLUP_DEPARTMENT_CATEGORY_SQL = f"""
SELECT CASE grouping(department_name, category_name) WHEN 0 THEN 'category'
            WHEN 1 THEN 'department' ELSE 'total' END AS level,
       department_name, category_name,
       coalesce(sum(order_item_subtotal), 0) AS revenue, coalesce(sum(order_item_quantity), 0) AS units
{_COMPLETED_HIERARCHY} AND department_name IS NOT NULL AND category_name IS NOT NULL
GROUP BY ROLLUP (department_name, category_name)
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, category_id, any_value(category_name) AS category_name,
       coalesce(sum(order_item_subtotal), 0) AS revenue, count(DISTINCT order_id) AS n_orders
FROM retail_orders JOIN order_items ON order_id = order_item_order_id
JOIN products ON order_item_product_id = product_id
JOIN categories ON product_category_id = category_id
WHERE order_status = 'COMPLETE' AND order_date IS NOT NULL
GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, revenue
FROM (SELECT product_id, any_value(product_name) AS product_name,
             coalesce(sum(order_item_subtotal), 0) AS revenue
      FROM retail_orders JOIN order_items ON order_id = order_item_order_id
      JOIN products ON order_item_product_id = product_id
      WHERE order_status = 'COMPLETE' GROUP BY product_id) p
ORDER BY revenue DESC, product_id LIMIT 10
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category_id, CAST(rank AS INTEGER) AS rank, product_id, units FROM (
  SELECT category_id, product_id, units,
         row_number() OVER (PARTITION BY category_id ORDER BY units DESC, product_id) AS rank
  FROM (SELECT category_id, product_id, coalesce(sum(order_item_quantity), 0) AS units
        FROM retail_orders JOIN order_items ON order_id = order_item_order_id
        JOIN products ON order_item_product_id = product_id
        JOIN categories ON product_category_id = category_id
        WHERE order_status = 'COMPLETE' GROUP BY 1, 2) u) r
WHERE rank <= 3
"""

CATEGORY_SHARE_OF_DEPARTMENT_SQL = f"""
SELECT department_name, category_name, units,
       CASE WHEN sum(units) OVER (PARTITION BY department_name) <> 0
            THEN units / sum(units) OVER (PARTITION BY department_name) END AS share
FROM (SELECT department_name, category_name, coalesce(sum(order_item_quantity), 0) AS units
      {_COMPLETED_HIERARCHY} AND department_name IS NOT NULL AND category_name IS NOT NULL
      GROUP BY 1, 2) u
"""

REVENUE_BY_STATE_SQL = """
SELECT customer_state, coalesce(sum(order_item_subtotal), 0) AS revenue,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_id) AS n_customers
FROM retail_orders JOIN order_items ON order_id = order_item_order_id
JOIN customers ON order_customer_id = customer_id
WHERE order_status = 'COMPLETE' AND customer_state IS NOT NULL
GROUP BY 1
"""

_DAILY_REVENUE = """
SELECT CAST(order_date AS DATE) AS order_day, coalesce(sum(order_item_subtotal), 0) AS revenue
FROM retail_orders JOIN order_items ON order_id = order_item_order_id
WHERE order_status = 'COMPLETE' AND order_date IS NOT NULL
GROUP BY 1
"""

RUNNING_REVENUE_SQL = f"""
SELECT order_day, revenue, sum(revenue) OVER (ORDER BY order_day) AS cumulative_revenue
FROM ({_DAILY_REVENUE}) d
"""

REVENUE_MOVING_AVERAGE_7D_SQL = f"""
WITH d AS ({_DAILY_REVENUE}),
cal AS (SELECT CAST(unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY)) AS DATE)
               AS order_day FROM d)
SELECT cal.order_day, coalesce(d.revenue, 0) AS revenue,
       CAST(sum(coalesce(d.revenue, 0)) OVER (ORDER BY cal.order_day
            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) / 7 AS avg_7d
FROM cal LEFT JOIN d ON cal.order_day = d.order_day
"""

WEEKDAY_HOUR_ORDER_COUNTS_SQL = """
SELECT CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week, CAST(hour(order_date) AS INTEGER) AS hour,
       count(*) AS n_orders
FROM retail_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

ORDER_STATUS_FUNNEL_MONTHLY_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, order_status, count(*) AS n_orders
FROM retail_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

PENDING_ORDER_AGING_SQL = """
WITH o AS (
  SELECT order_id, order_status,
         floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(order_date)) / 86400000000.0) AS age
  FROM retail_orders
  WHERE order_status IN ('PENDING', 'PENDING_PAYMENT', 'PROCESSING', 'PAYMENT_REVIEW', 'ON_HOLD')
    AND order_date IS NOT NULL),
v AS (SELECT order_item_order_id, sum(order_item_subtotal) AS value FROM order_items GROUP BY 1)
SELECT order_status,
       CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90'
            ELSE '91+' END AS age_bucket,
       count(*) AS n_orders, coalesce(sum(value), 0) AS open_value
FROM o LEFT JOIN v ON order_id = order_item_order_id
GROUP BY 1, 2
"""

PRODUCT_DAILY_UNITS_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, order_item_product_id AS product_id,
       coalesce(sum(order_item_quantity), 0) AS units, coalesce(sum(order_item_subtotal), 0) AS revenue
FROM retail_orders JOIN order_items ON order_id = order_item_order_id
WHERE order_status = 'COMPLETE' AND order_date IS NOT NULL
GROUP BY 1, 2
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT order_status, count(*) AS n_orders FROM retail_orders
WHERE NOT EXISTS (SELECT 1 FROM order_items WHERE order_item_order_id = order_id)
GROUP BY 1
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT basket_size, count(*) AS n_orders, coalesce(sum(value), 0) AS revenue
FROM (SELECT order_id, count(DISTINCT order_item_product_id) AS basket_size,
             sum(order_item_subtotal) AS value
      FROM retail_orders JOIN order_items ON order_id = order_item_order_id
      WHERE order_status = 'COMPLETE' GROUP BY 1) o
GROUP BY 1
"""
