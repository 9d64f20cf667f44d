"""Erasing personal data of inactive customers from the landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions.columns import ntz
from storeline.sinks.files import write_dataset
from storeline.sinks.warehouse import stage_rows
from storeline.sources.zones import list_datasets, read_zone


def erase_inactive_customers(spark: SparkSession, landing: str, cutoff: dt.datetime,
                             fmt: str = "parquet") -> DataFrame:
    """Erase customers without an order, of any status, since ``cutoff``.

    Of an inactive customer only the id stays in the landed customers, and the
    landed reviews no longer name them. Orders are left alone. Both tables are
    written in full to staging before either is replaced where readers find it, and a
    rerun changes nothing. Snapshots of earlier ingestions still hold the data until
    the storage expires them. Returns the landed customers with an ``erased`` mark.
    """
    tables = read_zone(spark, landing, ("customers", "retail_orders", "product_reviews"), fmt)
    customers, orders, reviews = tables["customers"], tables["retail_orders"], tables["product_reviews"]
    active = (orders.where(F.col("order_date") >= ntz(cutoff)).select(F.col("order_customer_id").alias("_active"))
              .where(F.col("_active").isNotNull()).distinct())
    marked = customers.join(active, F.col("customer_id") == F.col("_active"), "left")
    is_active = F.col("_active").isNotNull()
    kept = stage_rows(spark, marked.select("customer_id", *[
        F.when(is_active, F.col(c)).alias(c) for c in customers.columns if c != "customer_id"],
        (~is_active).alias("erased")), "customers")
    gone = kept.where("erased").select(F.col("customer_id").alias("_gone")).distinct()
    anonymous = stage_rows(spark, reviews.join(gone, F.col("customer_id") == F.col("_gone"), "left").select(*[
        F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c == "customer_id" else F.col(c)
        for c in reviews.columns]), "product_reviews")
    places = list_datasets(spark, landing)
    write_dataset(anonymous, places["product_reviews"], fmt)
    write_dataset(kept.drop("erased"), places["customers"], fmt)
    return kept


ERASED_CUSTOMERS_SQL = """
WITH active AS (SELECT DISTINCT order_customer_id AS id FROM retail_orders
                WHERE order_date >= TIMESTAMP '2024-01-01' AND order_customer_id IS NOT NULL)
SELECT customer_id, CASE WHEN id IS NOT NULL THEN customer_fname END AS customer_fname,
       CASE WHEN id IS NOT NULL THEN customer_lname END AS customer_lname,
       CASE WHEN id IS NOT NULL THEN customer_email END AS customer_email,
       CASE WHEN id IS NOT NULL THEN customer_password END AS customer_password,
       CASE WHEN id IS NOT NULL THEN customer_street END AS customer_street,
       CASE WHEN id IS NOT NULL THEN customer_city END AS customer_city,
       CASE WHEN id IS NOT NULL THEN customer_state END AS customer_state,
       CASE WHEN id IS NOT NULL THEN customer_zipcode END AS customer_zipcode, id IS NULL AS erased
FROM customers LEFT JOIN active ON customer_id = id
"""
