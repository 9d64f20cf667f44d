"""Runnable jobs: each takes a SparkSession and the folder holding the shop's
source tables (one Parquet dataset per table) and returns the job's result as
a lazy DataFrame. They are what a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions.columns import month_text
from storeline.ml import customers as ml_customers
from storeline.ml import orders as ml_orders
from storeline.ml import reviews as ml_reviews
from storeline.operators import itemsets, sketches
from storeline.operators.grouping import sum_or_zero
from storeline.operators.model import completed_lines
from storeline.plans import changelog, customers, exports, payments, pipelines, quality, reports, reviews, sales
from storeline.session import work_dir
from storeline.sinks.files import write_dataset
from storeline.sources.tables import read_tables
from storeline.sources.zones import path_exists
from storeline.streaming import order_updates


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    tables = read_tables(spark, root, names)
    return [tables[n] for n in names]


def revenue_by_order_date(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_order_date(*_read(spark, root, "retail_orders", "order_items"))


def avg_earning_per_weekday(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_earning_per_weekday(*_read(spark, root, "retail_orders", "order_items"))


def units_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.units_by_category(*_read(spark, root, "retail_orders", "order_items", "products",
                                            "categories", "departments"))


def best_category_per_department(spark: SparkSession, root: str) -> DataFrame:
    return reports.best_category_per_department(*_read(spark, root, "retail_orders", "order_items",
                                                       "products", "categories", "departments"))


def pending_ordersxcustomers(spark: SparkSession, root: str) -> DataFrame:
    return reports.pending_ordersxcustomers(*_read(spark, root, "retail_orders", "customers"))


def units_by_customer_department(spark: SparkSession, root: str) -> DataFrame:
    return reports.units_by_customer_department(*_read(spark, root, "customers", "retail_orders",
                                                       "order_items", "products", "categories",
                                                       "departments"))


def favorite_department_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return reports.favorite_department_per_customer(*_read(spark, root, "customers",
                                                           "retail_orders", "order_items",
                                                           "products", "categories",
                                                           "departments"))


def full_orders(spark: SparkSession, root: str) -> DataFrame:
    return reports.full_orders(*_read(spark, root, "retail_orders", "customers", "order_items",
                                      "products", "categories", "departments"))


# --- sales ----------------------------------------------------------------

_HIERARCHY = ("retail_orders", "order_items", "products", "categories", "departments")


def revenue_by_department_day(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_department_day(*_read(spark, root, *_HIERARCHY))


def revenue_rollup_department_category(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_rollup_department_category(*_read(spark, root, *_HIERARCHY))


def monthly_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_revenue_by_category(*_read(spark, root, "retail_orders", "order_items",
                                                    "products", "categories"))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_products_by_revenue(*_read(spark, root, "retail_orders", "order_items",
                                                "products"))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_products_per_category(*_read(spark, root, "retail_orders", "order_items",
                                                  "products", "categories"))


def category_share_of_department(spark: SparkSession, root: str) -> DataFrame:
    return sales.category_share_of_department(units_by_category(spark, root))


def revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_state(*_read(spark, root, "retail_orders", "order_items", "customers"))


def running_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.running_revenue(*_read(spark, root, "retail_orders", "order_items"))


def revenue_moving_average_7d(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_moving_average_7d(*_read(spark, root, "retail_orders", "order_items"))


def weekday_hour_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return sales.weekday_hour_order_counts(*_read(spark, root, "retail_orders"))


def order_status_funnel_monthly(spark: SparkSession, root: str) -> DataFrame:
    return sales.order_status_funnel_monthly(*_read(spark, root, "retail_orders"))


def pending_order_aging(spark: SparkSession, root: str) -> DataFrame:
    return sales.pending_order_aging(*_read(spark, root, "retail_orders", "order_items"))


def product_daily_units(spark: SparkSession, root: str) -> DataFrame:
    return sales.product_daily_units(*_read(spark, root, "retail_orders", "order_items"))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return sales.basket_size_distribution(*_read(spark, root, "retail_orders", "order_items"))


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    return sales.orders_without_lines(*_read(spark, root, "retail_orders", "order_items"))


# --- customers ------------------------------------------------------------

def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_lifetime_value(*_read(spark, root, "retail_orders", "order_items"))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_rfm(*_read(spark, root, "retail_orders", "order_items"))


def customer_order_gaps(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_order_gaps(*_read(spark, root, "retail_orders"))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.cohort_retention(*_read(spark, root, "retail_orders"))


def new_vs_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.new_vs_returning_customers(*_read(spark, root, "retail_orders"))


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_purchase_rate(*_read(spark, root, "retail_orders", "order_items"))


def favorite_category_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return customers.favorite_category_per_customer(*_read(spark, root, "retail_orders",
                                                           "order_items", "products",
                                                           "categories"))


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_360(*_read(spark, root, "customers", "retail_orders", "order_items",
                                         "product_reviews"))


def namesake_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.namesake_customers(*_read(spark, root, "customers"))


# --- reviews --------------------------------------------------------------

def review_stats_per_product(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_stats_per_product(*_read(spark, root, "product_reviews"))


def review_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_word_counts(*_read(spark, root, "product_reviews"))


# --- approximate aggregates, sampling, baskets ------------------------------

def approx_distinct_customers_per_month(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = _read(spark, root, "retail_orders")
    known = orders.where(F.col("order_date").isNotNull() & F.col("order_customer_id").isNotNull())
    return (known.groupBy(month_text("order_date").alias("month"))
            .agg(sketches.approx_distinct("order_customer_id").cast("bigint").alias("est_customers")))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    orders, items = _read(spark, root, "retail_orders", "order_items")
    lines = completed_lines(orders.select("order_id", "order_status"),
                            items.select("order_item_order_id", "order_item_subtotal"))
    values = (lines.groupBy("order_id")
              .agg(sum_or_zero("order_item_subtotal").cast("double").alias("value")))
    return sketches.approx_quantiles(values, "value", [0.5, 0.9, 0.99])


def approx_heavy_products(spark: SparkSession, root: str) -> DataFrame:
    (items,) = _read(spark, root, "order_items")
    heavy = sketches.heavy_hitters(items, "order_item_product_id", 0.01)
    return heavy.select(F.col("order_item_product_id").alias("product_id"),
                        F.col("n").alias("est_lines"))


def stratified_order_sample(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = _read(spark, root, "retail_orders")
    return sketches.stratified_sample(orders, "order_status", ["order_id"], 0.01, seed=42)


def _baskets(spark: SparkSession, root: str) -> DataFrame:
    return itemsets.baskets(*_read(spark, root, "retail_orders", "order_items"))


def basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    return itemsets.basket_pairs(_baskets(spark, root), min_orders=5)


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return itemsets.frequent_itemsets(_baskets(spark, root), min_support=0.001)


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    return itemsets.association_rules(_baskets(spark, root), min_support=0.001,
                                      min_confidence=0.1)


# --- data quality ---------------------------------------------------------

_SOURCES = ("departments", "categories", "products", "customers", "retail_orders", "order_items",
            "product_reviews")


def validate_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_references(read_tables(spark, root, _SOURCES))


def order_status_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_status_profile(*_read(spark, root, "retail_orders"))


def subtotal_mismatch_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.subtotal_mismatch_lines(*_read(spark, root, "order_items"))


def catalog_price_drift(spark: SparkSession, root: str) -> DataFrame:
    return quality.catalog_price_drift(*_read(spark, root, "order_items", "products"))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_profile(read_tables(spark, root, (*_SOURCES, "order_updates")))


def dedupe_order_items(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the de-duplicated order lines as a table and return it as stored."""
    (items,) = _read(spark, root, "order_items")
    out = out or work_dir(spark, "dedupe_order_items")
    write_dataset(quality.dedupe_order_items(items), f"{out}/order_items")
    return spark.read.parquet(f"{out}/order_items")


def quarantine_order_items(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write clean and quarantined order lines as two tables; return the quarantine."""
    items, orders, products = _read(spark, root, "order_items", "retail_orders", "products")
    clean, bad = quality.split_order_items(items, orders, products)
    out = out or work_dir(spark, "quarantine_order_items")
    write_dataset(clean, f"{out}/order_items_clean")
    write_dataset(bad, f"{out}/order_items_quarantine")
    return spark.read.parquet(f"{out}/order_items_quarantine")


def quarantine_reviews(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write clean and failing reviews as two tables; return the failing ones."""
    reviews_df, products, customers_df = _read(spark, root, "product_reviews", "products",
                                               "customers")
    clean, bad = quality.split_reviews(reviews_df, products, customers_df)
    out = out or work_dir(spark, "quarantine_reviews")
    write_dataset(clean, f"{out}/product_reviews_clean")
    write_dataset(bad, f"{out}/product_reviews_quarantine")
    return spark.read.parquet(f"{out}/product_reviews_quarantine")


# --- change log -----------------------------------------------------------

def apply_order_updates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the change log into the current-orders table and return it as stored.

    The table starts as a copy of the order snapshot. Later runs merge only the
    log's orders into it, and a change already applied alters nothing.
    """
    orders, updates = _read(spark, root, "retail_orders", "order_updates")
    table = f"{out or work_dir(spark, 'current_orders')}/retail_orders_current"
    if not path_exists(spark, table):
        snapshot = orders.select("order_id", *changelog.AFTER_IMAGE, F.lit(None).cast("bigint").alias("last_seq"))
        order_updates.upsert(spark, snapshot, table, ["order_id"])
    last = changelog.latest_changes(updates, values=("op", *changelog.AFTER_IMAGE)).withColumnRenamed("seq", "last_seq")
    order_updates.upsert(spark, last, table, ["order_id"], delete=F.col("op") == "d", version="last_seq")
    return order_updates.read_upserted(spark, table).select("order_id", *changelog.AFTER_IMAGE, "last_seq")


def fulfilment_time_by_month(spark: SparkSession, root: str) -> DataFrame:
    return changelog.fulfilment_time_by_month(*_read(spark, root, "order_updates"))


def fulfilment_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return changelog.fulfilment_time_percentiles(*_read(spark, root, "order_updates"))


def restate_daily_revenue(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    """Apply the change log to the orders behind the published daily revenue and return the days that moved.

    Revenue is published from the order snapshot first where no ``published`` dataset is given.
    """
    orders, items, updates = _read(spark, root, "retail_orders", "order_items", "order_updates")
    if published is None:
        published = f"{work_dir(spark, 'daily_revenue')}/published"
        pipelines.publish_daily_revenue(orders, items, published)
    return pipelines.restate_daily_revenue(spark, published, changelog.apply_order_updates(orders, updates), items)


def order_status_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the order status history table and return it as stored."""
    (updates,) = _read(spark, root, "order_updates")
    out = out or work_dir(spark, "order_status_history")
    write_dataset(changelog.order_status_history(updates), f"{out}/order_status_history")
    return spark.read.parquet(f"{out}/order_status_history")


# --- landing and exports --------------------------------------------------

def land_customers_table(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Land the customers table as CSV and return it as read back under its schema."""
    (customers_df,) = _read(spark, root, "customers")
    landing = landing or work_dir(spark, "landing")
    return pipelines.land_table(spark, customers_df, landing, "customers")


def land_document_collection(spark: SparkSession, root: str,
                             landing: str | None = None) -> DataFrame:
    """Land the review collection (nested fields as JSON text) and read it back."""
    (reviews_df,) = _read(spark, root, "product_reviews")
    landing = landing or work_dir(spark, "landing")
    return pipelines.land_table(spark, reviews_df, landing, "product_reviews")


def export_full_orders_by_month(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    tables = read_tables(spark, root, reports.REPORT_INPUTS["full_orders"])
    out = out or f"{work_dir(spark, 'export')}/full_orders_by_month"
    return pipelines.export_full_orders_by_month(spark, tables, out)


def order_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one nested JSON document per order and return them as read back."""
    documents = exports.order_documents(*_read(spark, root, "retail_orders", "order_items", "customers", "products"))
    return exports.write_documents(spark, documents, out or f"{work_dir(spark, 'export')}/order_documents")


def build_star_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the order lines' star schema and return its fact table as stored."""
    tables = read_tables(spark, root, pipelines.GOLD_INPUTS)
    return exports.build_star_schema(spark, tables, out or f"{work_dir(spark, 'export')}/star_schema")


def verify_review_purchases(spark: SparkSession, root: str) -> DataFrame:
    return reviews.verify_purchases(*_read(spark, root, "product_reviews", "retail_orders", "order_items"))


def reconcile_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Completed orders that were not paid exactly; payments without a known order are written to a table of their own."""
    orders, items, paid = _read(spark, root, "retail_orders", "order_items", "order_payments")
    write_dataset(payments.payments_without_order(orders, paid), f"{out or work_dir(spark, 'export')}/payments_without_order")
    return payments.reconcile_payments(orders, items, paid)


def revenue_by_visit_channel(spark: SparkSession, root: str) -> DataFrame:
    return payments.revenue_by_visit_channel(*_read(spark, root, "retail_orders", "order_items", "site_visits"))


# --- learning tasks -------------------------------------------------------

def review_rating_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train on rated reviews, save the model and its held-out AUC, score every body."""
    (reviews_df,) = _read(spark, root, "product_reviews")
    out = out or work_dir(spark, "review_rating_model")
    result = ml_reviews.train_and_score(reviews_df, model_path=f"{out}/model")
    spark.createDataFrame([("held_out_auc", float(result.held_out_auc))], "metric string, value double") \
        .write.mode("overwrite").json(f"{out}/metrics")
    return result.scores


def customer_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    return ml_customers.customer_segments(*_read(spark, root, "retail_orders", "order_items"))


def churn_classifier(spark: SparkSession, root: str) -> DataFrame:
    return ml_customers.churn_scores(*_read(spark, root, "retail_orders", "order_items", "customers")).scores


def fraud_order_classifier(spark: SparkSession, root: str) -> DataFrame:
    return ml_orders.fraud_scores(*_read(spark, root, "retail_orders", "order_items",
                                         "customers")).scores


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return ml_orders.product_recommendations(*_read(spark, root, "retail_orders", "order_items",
                                                    "products"))


def demand_forecast_per_category(spark: SparkSession, root: str) -> DataFrame:
    return ml_orders.demand_forecast(*_read(spark, root, "retail_orders", "order_items", "products",
                                            "categories"))
