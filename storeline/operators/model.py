"""The shop's snowflake joins.

    customers <- retail_orders <- order_items -> products -> categories -> departments

All joins are inner, single-key equi-joins: unmatched rows and null keys drop
out, duplicate keys multiply. No join strategy is fixed here: the planner
broadcasts a table whose size in bytes allows it, and adaptive execution splits
the partitions of hot keys (a shared guest account) in the shuffled joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.columns import status_is

def orders_with_status(orders: DataFrame, status: str) -> DataFrame:
    return orders.where(status_is(status))


def order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order expanded to its lines (orders without lines vanish)."""
    return orders.join(items, F.col("order_id") == F.col("order_item_order_id"), "inner")


#: Lines that one task groups by order.
LINES_PER_TASK = 1_000_000


def order_lines_to_group(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``order_lines`` for grouping by order, in tasks of about ``LINES_PER_TASK`` lines.

    Groups take far more memory than the compressed rows by whose size adaptive
    execution would merge tasks, so a large table gets a number of tasks by its rows.
    """
    tasks = -(-items.count() // LINES_PER_TASK)
    if tasks > items.sparkSession.sparkContext.defaultParallelism:
        orders, items = orders.repartition(tasks, "order_id"), items.repartition(tasks, "order_item_order_id")
    return order_lines(orders, items)


def lines_with_products(lines: DataFrame, products: DataFrame, categories: DataFrame,
                        departments: DataFrame | None = None) -> DataFrame:
    """Each order line with its product, category and (if given) department.

    The catalog tables are joined one by one, so the planner sees the size in
    bytes of each and broadcasts it while it is small.
    """
    joined = (lines.join(products, F.col("order_item_product_id") == F.col("product_id"), "inner")
              .join(categories, F.col("product_category_id") == F.col("category_id"), "inner"))
    if departments is None:
        return joined
    return joined.join(departments, F.col("category_department_id") == F.col("department_id"), "inner")


def completed_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Lines of orders whose status is exactly ``COMPLETE``."""
    return order_lines(orders_with_status(orders, "COMPLETE"), items)
