"""Market-basket analysis with Spark ML's parallel FP-Growth.

A transaction is a completed order as the set of its distinct products. The
set is built from distinct (order, product) pairs, so it is bounded by the
product catalog however many lines an order has. FP-Growth mines frequent
sets of any length and derives rules from them; pairs are counted directly.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.columns import COMPLETE, status_is
from storeline.operators.model import order_lines_to_group


def baskets(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """(order_id, items): completed orders with at least one line, products sorted."""
    lines = order_lines_to_group(orders.where(status_is(COMPLETE)).select("order_id"),
                                 order_items.select("order_item_order_id", "order_item_product_id"))
    pairs = lines.select("order_id", "order_item_product_id").distinct()
    return (pairs.groupBy("order_id")
            .agg(F.array_sort(F.collect_list("order_item_product_id")).alias("items")))


def _model(transactions: DataFrame, min_support: float, min_confidence: float = 0.0):
    return FPGrowth(itemsCol="items", minSupport=min_support,
                    minConfidence=min_confidence).fit(transactions)


def frequent_itemsets(transactions: DataFrame, min_support: float) -> DataFrame:
    """Every product set in at least ``min_support`` of the transactions."""
    sets = _model(transactions, min_support).freqItemsets
    return sets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def association_rules(transactions: DataFrame, min_support: float,
                      min_confidence: float) -> DataFrame:
    """Rules X -> y with confidence, lift and support (of X with y)."""
    rules = _model(transactions, min_support, min_confidence).associationRules
    return rules.select(F.array_sort("antecedent").alias("antecedent"),
                        F.col("consequent")[0].alias("consequent"),
                        "confidence", "lift", "support")


def basket_pairs(transactions: DataFrame, min_orders: int) -> DataFrame:
    """Unordered product pairs found together in at least ``min_orders`` transactions.

    Products in fewer transactions than that cannot be in such a pair and go
    first. Pairs are then listed within each basket, whose size the product
    catalog bounds, and counted with partial sums.
    """
    sold = transactions.select("order_id", F.explode("items").alias("item"))
    often = sold.groupBy("item").count().where(F.col("count") >= min_orders).select("item")
    items = (sold.join(often, "item", "left_semi").groupBy("order_id")
             .agg(F.array_sort(F.collect_set("item")).alias("items")))
    later = F.transform("items", lambda x, i: F.transform(
        F.slice("items", i + 2, F.size("items") - i - 1), lambda y: F.struct(x.alias("product_a"), y.alias("product_b"))))
    pairs = items.where(F.size("items") > 1).select(F.explode(F.flatten(later)).alias("pair")).select("pair.*")
    return (pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("n_orders"))
            .where(F.col("n_orders") >= min_orders))


# ---------------------------------------------------------------------------
# The same result in DuckDB SQL.

BASKET_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, order_item_product_id AS p
           FROM retail_orders JOIN order_items ON order_id = order_item_order_id
           WHERE order_status = 'COMPLETE')
SELECT x.p AS product_a, y.p AS product_b, count(*) AS n_orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.p < y.p
GROUP BY 1, 2 HAVING count(*) >= 5
"""
