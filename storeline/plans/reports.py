"""The five gold reports of the shop and the aggregates they are built from.

Each report is a function from DataFrames to a DataFrame; nothing runs until
the caller writes or collects the result. The report names are the names of
the published tables.

Rules every report follows (see ``operators.grouping``): exact status match,
grouping by *name* (namesakes and same-named departments merge), null group
keys dropped, sums that skip nulls and default to 0, and top-1 ties to the
name first in binary order.

Each ``*_SQL`` constant states the same result in DuckDB's dialect over the
source tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.columns import COMPLETE, PENDING, day_of_week, full_name, status_is
from storeline.operators.grouping import grouped_sum, sum_or_zero, top_per_group
from storeline.operators.model import completed_lines, lines_with_products, order_lines


def revenue_by_order_date(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Completed revenue per distinct order timestamp (not truncated to the day)."""
    done = orders.where(status_is(COMPLETE) & F.col("order_date").isNotNull())
    lines = order_lines(done.select("order_id", "order_date"),
                        order_items.select("order_item_order_id", "order_item_subtotal"))
    return lines.groupBy("order_date").agg(sum_or_zero("order_item_subtotal").alias("order_item_subtotal"))


def avg_earning_per_weekday(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Unweighted mean of the per-timestamp completed totals, by weekday (Monday 0)."""
    daily = revenue_by_order_date(orders, order_items)
    return (daily.groupBy(day_of_week("order_date").alias("day_of_week"))
            .agg((F.sum("order_item_subtotal").cast("double") / F.count(F.lit(1)))
                 .alias("order_item_subtotal")))


def _completed_units_by_product(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    return completed_lines(orders.select("order_id", "order_status"),
                           order_items.select("order_item_order_id", "order_item_product_id",
                                              "order_item_quantity"))


def units_by_category(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                      categories: DataFrame, departments: DataFrame) -> DataFrame:
    """Completed units per (department_name, category_name)."""
    hierarchy = (products.select("product_id", "product_category_id"),
                 categories.select("category_id", "category_department_id",
                                   "category_name"),
                 departments.select("department_id", "department_name"))
    lines = lines_with_products(_completed_units_by_product(orders, order_items), *hierarchy)
    return grouped_sum(lines, ["department_name", "category_name"], "order_item_quantity")


def best_category_per_department(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                                 categories: DataFrame, departments: DataFrame) -> DataFrame:
    """The category name with the most completed units in each department name."""
    units = units_by_category(orders, order_items, products, categories, departments)
    return (top_per_group(units, "department_name", "order_item_quantity", "category_name")
            .select("department_name", "category_name"))


def pending_ordersxcustomers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Number of ``PENDING`` orders per customer full name.

    Orders are counted per customer id before the customer join, so a hot
    customer (a shared guest account) reaches the join as a single row.
    """
    per_customer = (orders.where(status_is(PENDING) & F.col("order_customer_id").isNotNull())
                    .groupBy("order_customer_id")
                    .agg(F.count("order_id").alias("n_orders")))
    named = (per_customer
             .join(customers.select("customer_id", "customer_fname", "customer_lname"),
                   F.col("order_customer_id") == F.col("customer_id"), "inner")
             .select(full_name().alias("full_name"), "n_orders"))
    return (named.where(F.col("full_name").isNotNull())
            .groupBy("full_name")
            .agg(F.sum("n_orders").alias("order_id")))


def units_by_customer_department(customers: DataFrame, orders: DataFrame, order_items: DataFrame,
                                 products: DataFrame, categories: DataFrame,
                                 departments: DataFrame) -> DataFrame:
    """Completed units per (customer full name, department name).

    Units are first summed per (customer id, department) and only then joined
    to customers, so the customer join sees at most one row per customer and
    department however many lines a customer has.
    """
    hierarchy = (products.select("product_id", "product_category_id"),
                 categories.select("category_id", "category_department_id"),
                 departments.select("department_id", "department_name"))
    lines = completed_lines(orders.select("order_id", "order_status", "order_customer_id"),
                            order_items.select("order_item_order_id", "order_item_product_id",
                                               "order_item_quantity"))
    per_id = (lines_with_products(lines, *hierarchy)
              .where(F.col("department_name").isNotNull() & F.col("order_customer_id").isNotNull())
              .groupBy("order_customer_id", "department_name")
              .agg(F.sum("order_item_quantity").alias("units")))
    named = (per_id
             .join(customers.select("customer_id", "customer_fname", "customer_lname"),
                   F.col("order_customer_id") == F.col("customer_id"), "inner")
             .select(full_name().alias("full_name"), "department_name", "units"))
    return grouped_sum(named, ["full_name", "department_name"], "units", "order_item_quantity")


def favorite_department_per_customer(customers: DataFrame, orders: DataFrame,
                                     order_items: DataFrame, products: DataFrame,
                                     categories: DataFrame, departments: DataFrame) -> DataFrame:
    """The department name with the most completed units for each customer full name."""
    units = units_by_customer_department(customers, orders, order_items, products, categories,
                                         departments)
    return (top_per_group(units, "full_name", "order_item_quantity", "department_name")
            .select("full_name", "department_name"))


FULL_ORDERS_COLUMNS = (
    "order_id", "order_date", "order_status", "customer_fname", "customer_lname",
    "customer_street", "customer_city", "customer_state", "customer_zipcode",
    "department_name", "category_name", "product_name", "order_item_quantity",
    "order_item_product_price", "order_item_subtotal",
)


def full_orders(orders: DataFrame, customers: DataFrame, order_items: DataFrame,
                products: DataFrame, categories: DataFrame, departments: DataFrame) -> DataFrame:
    """One wide row per order line, all statuses, values copied unchanged.

    Orders meet customers before lines: the order table is smaller than the
    line table, so the join whose key can be hot (a shared customer) moves
    fewer rows. Adaptive execution splits a hot customer's partition.
    """
    hierarchy = (
        products.select("product_id", "product_category_id", "product_name"),
        categories.select("category_id", "category_department_id", "category_name"),
        departments.select("department_id", "department_name"))
    with_customer = orders.join(
        customers.select("customer_id", "customer_fname", "customer_lname", "customer_street", "customer_city",
                         "customer_state", "customer_zipcode"),
        F.col("order_customer_id") == F.col("customer_id"), "inner")
    lines = order_lines(with_customer,
                        order_items.select("order_item_order_id", "order_item_product_id",
                                           "order_item_quantity", "order_item_product_price",
                                           "order_item_subtotal"))
    return lines_with_products(lines, *hierarchy).select(*FULL_ORDERS_COLUMNS)


# Report name -> the tables it reads, in the order its function takes them.
REPORT_INPUTS: dict[str, tuple[str, ...]] = {
    "avg_earning_per_weekday": ("retail_orders", "order_items"),
    "best_category_per_department": ("retail_orders", "order_items", "products", "categories",
                                     "departments"),
    "pending_ordersxcustomers": ("retail_orders", "customers"),
    "favorite_department_per_customer": ("customers", "retail_orders", "order_items", "products",
                                         "categories", "departments"),
    "full_orders": ("retail_orders", "customers", "order_items", "products", "categories",
                    "departments"),
}

_REPORT_FUNCTIONS = {
    "avg_earning_per_weekday": avg_earning_per_weekday,
    "best_category_per_department": best_category_per_department,
    "pending_ordersxcustomers": pending_ordersxcustomers,
    "favorite_department_per_customer": favorite_department_per_customer,
    "full_orders": full_orders,
}

REPORT_NAMES = tuple(REPORT_INPUTS)

# Group key each report is presented in, ascending; the wide table has none.
PRESENTATION_ORDER: dict[str, tuple[str, ...]] = {
    "avg_earning_per_weekday": ("day_of_week",),
    "best_category_per_department": ("department_name",),
    "pending_ordersxcustomers": ("full_name",),
    "favorite_department_per_customer": ("full_name",),
    "full_orders": (),
}


def is_bulk(name: str) -> bool:
    """Whether a report is for other programs and compressed on export; the others are read as they are."""
    return not PRESENTATION_ORDER.get(name)


def in_presentation_order(name: str, df: DataFrame) -> DataFrame:
    """The report sorted once by its group key, for export; a global sort is a
    range-partitioned shuffle, so it stays parallel."""
    keys = PRESENTATION_ORDER.get(name, ())
    return df.orderBy(*keys) if keys else df


def compute_report(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute report ``name`` from a table set holding at least its inputs."""
    if name not in REPORT_INPUTS:
        raise ValueError(f"unknown report {name!r}; known: {', '.join(REPORT_NAMES)}")
    missing = [t for t in REPORT_INPUTS[name] if t not in tables]
    if missing:
        raise KeyError(f"report {name} needs tables {missing}")
    args = [tables[t] for t in REPORT_INPUTS[name]]
    return _REPORT_FUNCTIONS[name](*args)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the source tables.

REVENUE_BY_ORDER_DATE_SQL = """
SELECT order_date, coalesce(sum(order_item_subtotal), 0) AS order_item_subtotal
FROM retail_orders JOIN order_items ON order_id = order_item_order_id
WHERE order_status = 'COMPLETE' AND order_date IS NOT NULL
GROUP BY order_date
"""

AVG_EARNING_PER_WEEKDAY_SQL = """
SELECT CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week,
       CAST(sum(total) AS DOUBLE) / count(*) AS order_item_subtotal
FROM (SELECT order_date, coalesce(sum(order_item_subtotal), 0) AS total
      FROM retail_orders JOIN order_items ON order_id = order_item_order_id
      WHERE order_status = 'COMPLETE' AND order_date IS NOT NULL
      GROUP BY order_date) d
GROUP BY 1
"""

UNITS_BY_CATEGORY_SQL = """
SELECT department_name, category_name, coalesce(sum(order_item_quantity), 0) AS order_item_quantity
FROM retail_orders JOIN order_items ON order_id = order_item_order_id
JOIN products ON order_item_product_id = product_id
JOIN categories ON product_category_id = category_id
JOIN departments ON category_department_id = department_id
WHERE order_status = 'COMPLETE' AND department_name IS NOT NULL AND category_name IS NOT NULL
GROUP BY 1, 2
"""

BEST_CATEGORY_PER_DEPARTMENT_SQL = f"""
SELECT department_name, category_name
FROM (SELECT *, row_number() OVER (PARTITION BY department_name
                                   ORDER BY order_item_quantity DESC, category_name) AS rn
      FROM ({UNITS_BY_CATEGORY_SQL}) g) r
WHERE rn = 1
"""

PENDING_ORDERSXCUSTOMERS_SQL = """
SELECT customer_fname || ' ' || customer_lname AS full_name, count(order_id) AS order_id
FROM retail_orders JOIN customers ON order_customer_id = customer_id
WHERE order_status = 'PENDING' AND customer_fname IS NOT NULL AND customer_lname IS NOT NULL
GROUP BY 1
"""

UNITS_BY_CUSTOMER_DEPARTMENT_SQL = """
SELECT customer_fname || ' ' || customer_lname AS full_name, department_name,
       coalesce(sum(order_item_quantity), 0) AS order_item_quantity
FROM retail_orders JOIN customers ON order_customer_id = customer_id
JOIN order_items ON order_id = order_item_order_id
JOIN products ON order_item_product_id = product_id
JOIN categories ON product_category_id = category_id
JOIN departments ON category_department_id = department_id
WHERE order_status = 'COMPLETE' AND customer_fname IS NOT NULL AND customer_lname IS NOT NULL
  AND department_name IS NOT NULL
GROUP BY 1, 2
"""

FAVORITE_DEPARTMENT_PER_CUSTOMER_SQL = f"""
SELECT full_name, department_name
FROM (SELECT *, row_number() OVER (PARTITION BY full_name
                                   ORDER BY order_item_quantity DESC, department_name) AS rn
      FROM ({UNITS_BY_CUSTOMER_DEPARTMENT_SQL}) g) r
WHERE rn = 1
"""

FULL_ORDERS_SQL = """
SELECT order_id, order_date, order_status, customer_fname, customer_lname, customer_street,
       customer_city, customer_state, customer_zipcode, department_name, category_name,
       product_name, order_item_quantity, order_item_product_price, order_item_subtotal
FROM retail_orders JOIN customers ON order_customer_id = customer_id
JOIN order_items ON order_id = order_item_order_id
JOIN products ON order_item_product_id = product_id
JOIN categories ON product_category_id = category_id
JOIN departments ON category_department_id = department_id
"""
