"""Order and product models: fraud scores, product recommendations and a
monthly demand forecast per category."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.columns import COMPLETE, canonical_status, day_of_week, status_is
from storeline.operators.model import lines_with_products, order_lines, order_lines_to_group
from storeline.sinks.warehouse import stage_rows

FRAUD_FEATURES = ("n_lines", "units", "value", "max_price", "hour", "weekday", "known_customer",
                  "customer_orders", "customer_has_name", "price_gap")


@dataclass
class FraudScores:
    scores: DataFrame
    held_out_auc: float


def order_features(orders: DataFrame, order_items: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order: basket size and value, time of day, and customer history.

    Every aggregate is per order or per customer id, then joined by key. The join
    by order comes last, so it deals the orders of a hot customer (a shared guest
    account) evenly to the tasks that learn from the rows.
    """
    per_order = (order_items.groupBy("order_item_order_id")
                 .agg(F.count(F.lit(1)).alias("n_lines"),
                      F.coalesce(F.sum("order_item_quantity"), F.lit(0)).alias("units"),
                      F.coalesce(F.sum("order_item_subtotal"), F.lit(0)).cast("double").alias("value"),
                      F.coalesce(F.max("order_item_product_price"), F.lit(0)).cast("double")
                      .alias("max_price"),
                      F.coalesce(F.sum(F.col("order_item_quantity") * F.col("order_item_product_price")
                                       - F.col("order_item_subtotal")), F.lit(0)).cast("double")
                      .alias("price_gap")))
    per_customer = (orders.where(F.col("order_customer_id").isNotNull())
                    .groupBy("order_customer_id").agg(F.count(F.lit(1)).alias("customer_orders")))
    known = customers.select(F.col("customer_id").alias("_cid"),
                             (F.col("customer_fname").isNotNull()
                              & F.col("customer_lname").isNotNull()).cast("double")
                             .alias("customer_has_name"))
    per_customer = per_customer.withColumnRenamed("order_customer_id", "_pcid")
    with_customer = (orders.join(per_customer, F.col("order_customer_id") == F.col("_pcid"), "left")
                     .join(known, F.col("order_customer_id") == F.col("_cid"), "left"))
    base = with_customer.join(per_order, F.col("order_id") == F.col("order_item_order_id"), "left")
    return base.select(
        "order_id", "order_status",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
          for c in ("n_lines", "units", "value", "max_price", "price_gap", "customer_orders",
                    "customer_has_name")],
        F.coalesce(F.hour("order_date"), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(day_of_week("order_date"), F.lit(-1)).cast("double").alias("weekday"),
        F.col("_cid").isNotNull().cast("double").alias("known_customer"))


def fraud_scores(orders: DataFrame, order_items: DataFrame, customers: DataFrame) -> FraudScores:
    """Probability that an order is fraudulent, learnt from SUSPECTED_FRAUD orders.

    One in five orders (by a hash of the id) is held out to measure the area
    under the ROC curve.
    """
    feats = order_features(orders, order_items, customers).withColumn(
        "label", (canonical_status("order_status") == "SUSPECTED_FRAUD").cast("double"))
    feats = feats.withColumn("label", F.coalesce("label", F.lit(0.0)))
    held = (F.abs(F.xxhash64("order_id")) % 5) == 0
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FRAUD_FEATURES), outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, seed=7),
    ])
    model = pipeline.fit(feats.where(~held))
    scored = model.transform(feats)
    test = scored.where(held)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(test)
    return FraudScores(scored.select("order_id", vector_to_array("probability")[1].alias("p_fraud")),
                       auc)


def _with_number(df: DataFrame, key: str, number: str) -> DataFrame:
    """``df`` with a 32-bit integer for each value of ``key``, as ALS needs: the value itself if all fit."""
    low, high = df.agg(F.min(key), F.max(key)).first()
    if low is None or (-2**31 <= low and high < 2**31):
        return df.withColumn(number, F.col(key).cast("int"))
    parts = 4096
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    place = F.row_number().over(Window.partitionBy("_part").orderBy(key)) - 1
    numbers = df.select(key, part.alias("_part")).distinct().select(key, (place * parts + F.col("_part")).alias(number))
    return df.join(numbers, key)


#: Customers whose scores one task computes together.
CUSTOMERS_AT_ONCE = 20_000


def _best_new_products(n: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """For tasks: some customers and the catalog, to each customer's ``n`` best products not bought yet."""
    def run(customers: pd.DataFrame, catalog: pd.DataFrame) -> pd.DataFrame:
        catalog = catalog.sort_values("product_id")  # of equal scores, the smaller id comes first
        products, items, found = catalog["product_id"].to_numpy(), pd.Index(catalog["item"]), []
        factors = np.stack(catalog["features"]).T
        for start in range(0, len(customers), 500):
            some = customers.iloc[start:start + 500]
            scores = np.stack(some["features"]) @ factors
            row = np.repeat(np.arange(len(some)), some["owned"].map(len))
            scores[row, items.get_indexer(np.concatenate(some["owned"].to_list()))] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :n]
            found.append(pd.DataFrame({
                "customer_id": np.repeat(some["customer_id"].to_numpy(), best.shape[1]),
                "rank": np.tile(np.arange(1, best.shape[1] + 1), len(some)),
                "product_id": products[best].ravel(),
                "score": np.take_along_axis(scores, best, axis=1).ravel().astype("float64")}))
        found = pd.concat(found)
        return found[found["score"] > -np.inf]
    return run


def product_recommendations(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                            n: int = 10, seed: int = 7) -> DataFrame:
    """Top ``n`` products per customer not bought before, from implicit-feedback ALS.

    Feedback is the number of distinct completed orders in which the customer
    bought the product; only products in the catalog are recommended. Each task
    scores the whole catalog for a bounded number of customers, and only the best
    products leave it.
    """
    spark = orders.sparkSession
    lines = order_lines_to_group(orders.where(status_is(COMPLETE) & F.col("order_customer_id").isNotNull())
                                 .select("order_id", "order_customer_id"),
                                 order_items.select("order_item_order_id", "order_item_product_id"))
    catalog = products.select("product_id")
    bought = (lines.join(catalog, F.col("order_item_product_id") == F.col("product_id"), "inner")
              .select(F.col("order_customer_id").alias("customer_id"), "product_id", "order_id").distinct()
              .groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).cast("float").alias("strength")))
    bought = stage_rows(spark, bought, "purchases")
    rated = _with_number(_with_number(bought, "customer_id", "user"), "product_id", "item")
    als = ALS(userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True,
              rank=16, maxIter=10, regParam=0.05, alpha=10.0, coldStartStrategy="drop", seed=seed)
    model = als.fit(rated)
    parts = -(-model.userFactors.count() // CUSTOMERS_AT_ONCE)
    customers = (rated.groupBy("customer_id", "user").agg(F.collect_list("item").alias("owned"))
                 .join(model.userFactors.withColumnRenamed("id", "user"), "user")
                 .withColumn("part", F.pmod(F.xxhash64("user"), F.lit(parts))))
    sold = (rated.select("product_id", "item").distinct()
            .join(model.itemFactors.withColumnRenamed("id", "item"), "item")
            .crossJoin(spark.range(parts).withColumnRenamed("id", "part")))
    return customers.groupBy("part").cogroup(sold.groupBy("part")).applyInPandas(
        _best_new_products(n), "customer_id bigint, rank int, product_id bigint, score double")


def monthly_category_units(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                           categories: DataFrame) -> DataFrame:
    """Completed units per (category, first day of the month)."""
    lines = order_lines(orders.where(status_is(COMPLETE) & F.col("order_date").isNotNull())
                        .select("order_id", "order_date"),
                        order_items.select("order_item_order_id", "order_item_product_id",
                                           "order_item_quantity"))
    hierarchy = (products.select("product_id", "product_category_id"),
                 categories.select("category_id"))
    return (lines_with_products(lines, *hierarchy)
            .groupBy("category_id", F.trunc(F.to_date("order_date"), "month").alias("month"))
            .agg(F.coalesce(F.sum("order_item_quantity"), F.lit(0)).alias("units")))


def demand_forecast(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                    categories: DataFrame) -> DataFrame:
    """Next month's completed units per category from a least-squares trend.

    Months without sales count as 0. The fit uses closed-form sums per
    category (one grouped aggregation), so it needs no per-category loop.
    """
    monthly = monthly_category_units(orders, order_items, products, categories)
    lo, hi = monthly.agg(F.min("month"), F.max("month")).first()
    if lo is None:
        return monthly.sparkSession.createDataFrame(
            [], "category_id bigint, forecast_month string, forecast_units double, history_months bigint")
    calendar = F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 MONTH")))
    per_category = monthly.select("category_id").distinct().select("category_id",
                                                                  calendar.alias("month"))
    filled = (per_category.join(monthly, ["category_id", "month"], "left")
              .select("category_id", "month",
                      F.months_between("month", F.lit(lo)).cast("double").alias("x"),
                      F.coalesce("units", F.lit(0)).cast("double").alias("y")))
    fit = (filled.groupBy("category_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
                F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
                F.max("x").alias("last_x"), F.max("month").alias("last_month")))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    forecast = F.greatest(F.lit(0.0), intercept + slope * (F.col("last_x") + 1))
    return fit.select("category_id",
                      F.date_format(F.add_months("last_month", 1), "yyyy-MM").alias("forecast_month"),
                      forecast.alias("forecast_units"), F.col("n").alias("history_months"))
