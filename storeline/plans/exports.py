"""The shop's orders in the shapes that other systems load.

* ``order_documents``: one nested document per order, for a document database
  or a search index.
* ``star_schema``: order lines as a fact table with date, customer and product
  dimensions. Lines with a missing reference point at an unknown member (key
  -1), so joining the fact to its dimensions loses no line.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.sinks.files import TIMESTAMP_TEXT, write_dataset

UNKNOWN_KEY = -1
CUSTOMER_FIELDS = ("customer_id", "customer_fname", "customer_lname", "customer_city", "customer_state")


def order_documents(orders: DataFrame, order_items: DataFrame, customers: DataFrame,
                    products: DataFrame) -> DataFrame:
    """order_id, order_date, order_status, customer, lines, total of every order.

    Repeated copies of a line count once; lines follow their ids. An order
    without lines has an empty list and a total of 0.00; one whose customer is
    unknown has no customer. A document holds all lines of its order, so an
    order must fit into memory.
    """
    line = F.struct("order_item_id", F.col("order_item_product_id").alias("product_id"), "product_name",
                    F.col("order_item_quantity").alias("quantity"),
                    F.col("order_item_subtotal").alias("subtotal"))
    named = order_items.join(products.select("product_id", "product_name"),
                             F.col("order_item_product_id") == F.col("product_id"), "left")
    lines = (named.where(F.col("order_item_order_id").isNotNull())
             .select(F.col("order_item_order_id").alias("_order"), line.alias("line"))
             .groupBy("_order").agg(F.array_sort(F.collect_set("line")).alias("lines")))
    who = customers.select(F.col("customer_id").alias("_customer"), F.struct(*CUSTOMER_FIELDS).alias("customer"))
    joined = (orders.join(lines, F.col("order_id") == F.col("_order"), "left")
              .join(who, F.col("order_customer_id") == F.col("_customer"), "left")
              .withColumn("lines", F.coalesce("lines", F.array().cast(lines.schema["lines"].dataType))))
    total = F.aggregate("lines", F.lit(0).cast("decimal(28,2)"), lambda t, x: (
        t + F.coalesce(x["subtotal"], F.lit(0).cast("decimal(18,2)"))).cast("decimal(28,2)"))
    return joined.select("order_id", "order_date", "order_status", "customer", "lines", total.alias("total"))


def write_documents(spark: SparkSession, documents: DataFrame, path: str) -> DataFrame:
    """Replace the JSON Lines dataset at ``path``, in gzip files, and return it as read back."""
    write_dataset(documents, path, "json", options={"timestampNTZFormat": TIMESTAMP_TEXT, "compression": "gzip"})
    return spark.read.schema(documents.schema).option("timestampNTZFormat", TIMESTAMP_TEXT).json(path)


def _date_key(day: Column) -> Column:
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def _or_unknown(key: Column) -> Column:
    return F.coalesce(key, F.lit(UNKNOWN_KEY))


def _with_unknown(dimension: DataFrame, key: str) -> DataFrame:
    """The dimension plus one member that stands for every missing reference."""
    unknown = dimension.sparkSession.range(1).select(*[
        F.lit(UNKNOWN_KEY if f.name == key else None).cast(f.dataType).alias(f.name) for f in dimension.schema])
    return dimension.unionByName(unknown)


def star_schema(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """dim_date, dim_customer, dim_product and fact_order_lines.

    The fact has one row per distinct order line of any status.
    """
    orders, customers, products = (tables[n] for n in ("retail_orders", "customers", "products"))
    day = F.to_date("order_date")
    dates = orders.where(F.col("order_date").isNotNull()).select(
        _date_key(day).alias("date_key"), day.alias("day"), F.year(day).alias("year"),
        F.month(day).alias("month"), F.dayofweek(day).alias("day_of_week")).distinct()
    placed = (tables["categories"].join(
        tables["departments"], F.col("category_department_id") == F.col("department_id"), "left")
        .select("category_id", "category_name", "department_name"))
    catalog = products.join(placed, F.col("product_category_id") == F.col("category_id"), "left").select(
        "product_id", "product_name", "product_price", "category_name", "department_name")

    known_customers = customers.select(F.col("customer_id").alias("_customer"))
    headers = (orders.join(known_customers, F.col("order_customer_id") == F.col("_customer"), "left")
               .select(F.col("order_id").alias("_order"), "order_status", _date_key(day).alias("_date"), "_customer"))
    known_products = products.select(F.col("product_id").alias("_product"))
    lines = order_items_once(tables["order_items"])
    fact = (lines.join(headers, F.col("order_item_order_id") == F.col("_order"), "left")
            .join(known_products, F.col("order_item_product_id") == F.col("_product"), "left")
            .select("order_item_id", F.col("order_item_order_id").alias("order_id"), "order_status",
                    _or_unknown(F.col("_date")).alias("date_key"),
                    _or_unknown(F.col("_customer")).alias("customer_id"),
                    _or_unknown(F.col("_product")).alias("product_id"),
                    F.col("order_item_quantity").alias("quantity"), F.col("order_item_subtotal").alias("subtotal")))
    return {"dim_date": _with_unknown(dates, "date_key"),
            "dim_customer": _with_unknown(customers.drop("customer_password"), "customer_id"),
            "dim_product": _with_unknown(catalog, "product_id"),
            "fact_order_lines": fact}


def order_items_once(order_items: DataFrame) -> DataFrame:
    """Order lines without their repeated copies."""
    return order_items.dropDuplicates(["order_item_id"])


def build_star_schema(spark: SparkSession, tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Replace the star schema's tables under ``out`` and return the stored fact.

    Dimensions are written before the fact. A fact key that its dimension lacks
    is an error.
    """
    stored = {}
    for name, df in star_schema(tables).items():
        write_dataset(df, f"{out}/{name}")
        stored[name] = spark.read.schema(df.schema).parquet(f"{out}/{name}")
    fact = stored["fact_order_lines"]
    for dimension, key in (("dim_date", "date_key"), ("dim_customer", "customer_id"), ("dim_product", "product_id")):
        lost = fact.select(key).distinct().join(stored[dimension], key, "left_anti").limit(5).collect()
        if lost:
            raise RuntimeError(f"{dimension} lacks {key} {[r[0] for r in lost]}")
    return fact


# ---------------------------------------------------------------------------
# The fact table and the flat parts of the documents in DuckDB SQL.

STAR_SCHEMA_FACT_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items)
SELECT i.order_item_id, i.order_item_order_id AS order_id, o.order_status,
       coalesce(CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER), -1) AS date_key,
       coalesce(c.customer_id, -1) AS customer_id, coalesce(p.product_id, -1) AS product_id,
       i.order_item_quantity AS quantity, i.order_item_subtotal AS subtotal
FROM i LEFT JOIN retail_orders o ON i.order_item_order_id = o.order_id
LEFT JOIN customers c ON o.order_customer_id = c.customer_id
LEFT JOIN products p ON i.order_item_product_id = p.product_id
"""

ORDER_DOCUMENT_TOTALS_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items)
SELECT o.order_id, any_value(o.order_date) AS order_date, any_value(o.order_status) AS order_status,
       any_value(c.customer_fname) AS customer_fname, count(i.order_item_id) AS n_lines,
       min(i.order_item_id) AS first_line, coalesce(sum(i.order_item_subtotal), 0) AS total
FROM retail_orders o LEFT JOIN i ON i.order_item_order_id = o.order_id
LEFT JOIN customers c ON o.order_customer_id = c.customer_id
GROUP BY o.order_id
"""
