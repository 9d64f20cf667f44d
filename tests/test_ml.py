"""Learning tasks: held-out quality where the data carries a label, shape otherwise."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_root
from storeline import schemas
from storeline.ml import orders as ml_orders
from storeline.ml import reviews as ml_reviews
from storeline.plans import jobs
from storeline.sources.tables import read_table


def test_review_classifier_held_out_auc(spark, scratch_dir):
    root = str(data_root() / "sf0.01")
    reviews = read_table(spark, root, "product_reviews")
    result = ml_reviews.train_and_score(reviews, model_path=f"{scratch_dir}/model")
    assert result.held_out_auc >= 0.75
    scores = result.scores
    assert scores.count() == reviews.where(F.col("body").isNotNull()).count()
    assert scores.where((F.col("p_positive") < 0) | (F.col("p_positive") > 1)).count() == 0


def test_review_classifier_never_trains_on_held_out(spark):
    data = ml_reviews.labelled_reviews(read_table(spark, str(data_root() / "sf0.001"),
                                                  "product_reviews"))
    held = data.where("held_out").select("_id").collect()
    assert held and all(r._id[-1].lower() in "01" for r in held)


def test_models_produce_one_row_per_subject(spark):
    root = str(data_root() / "sf0.001")
    segments = jobs.customer_segments_kmeans(spark, root)
    assert segments.select("customer_id").distinct().count() == segments.count()
    recs = jobs.product_recommendations(spark, root)
    assert recs.groupBy("customer_id").count().where("count <> 10").count() == 0
    assert recs.where("customer_id = 1").count() == 10  # the guest account, which has bought most of the catalog
    forecast = jobs.demand_forecast_per_category(spark, root)
    assert forecast.where(F.col("forecast_units") < 0).count() == 0
    fraud = jobs.fraud_order_classifier(spark, root)
    assert fraud.count() == read_table(spark, root, "retail_orders").count()
    churn = jobs.churn_classifier(spark, root)
    assert churn.where("p_churn between 0 and 1").count() == churn.select("customer_id").distinct().count() == churn.count()
    assert read_table(spark, root, "customers").join(churn, "customer_id", "left_anti").count() == 0


def _table(spark, schema, n, **columns):
    return spark.range(n).select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def test_recommendations_take_customer_ids_beyond_32_bits(spark):
    far = 5_000_000_000
    orders = _table(spark, schemas.ORDERS, 60, order_id=F.col("id"), order_customer_id=F.col("id") % 12 + far,
                    order_status=F.lit("COMPLETE"))
    items = _table(spark, schemas.ORDER_ITEMS, 60, order_item_id=F.col("id"), order_item_order_id=F.col("id"),
                   order_item_product_id=F.col("id") % 8)
    products = _table(spark, schemas.PRODUCTS, 8, product_id=F.col("id"))
    recs = ml_orders.product_recommendations(orders, items, products, n=3).collect()
    bought = {(i % 12 + far, i % 8) for i in range(60)}
    assert sorted((r.customer_id, r["rank"]) for r in recs) == [
        (c + far, rank) for c in range(12) for rank in range(1, min(3, 8 - sum(k == c + far for k, _ in bought)) + 1)]
    assert not bought & {(r.customer_id, r.product_id) for r in recs}


def test_orders_of_a_hot_customer_are_spread_over_tasks(spark):
    orders = _table(spark, schemas.ORDERS, 800, order_id=F.col("id"), order_customer_id=F.lit(1), order_status=F.lit("COMPLETE"))
    items = _table(spark, schemas.ORDER_ITEMS, 800, order_item_id=F.col("id"), order_item_order_id=F.col("id"))
    customers = _table(spark, schemas.CUSTOMERS, 5, customer_id=F.col("id"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = ml_orders.order_features(orders, items, customers)
        per_task = [r["count"] for r in rows.groupBy(F.spark_partition_id()).agg(F.count("*").alias("count"), F.sum("n_lines")).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(per_task) == 800 and max(per_task) < 200
