"""Order exports, erasure, restated revenue, verified reviews and outside publishing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from helpers import assert_same, duck, rows, sql_rows
from storeline.operators.ranking import with_latest
from storeline.plans import changelog, exports, jobs, pipelines, privacy, reviews
from storeline.sinks.files import write_zone_table
from storeline.sinks.warehouse import publish_with_connector
from storeline.sources.documents import JsonCollections, scan_document_database
from storeline.sources.tables import read_table, read_tables
from storeline.sources.zones import make_current, read_dataset, read_zone, snapshot_folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("restate_daily_revenue", pipelines.RESTATED_REVENUE_SQL),
    ("verify_review_purchases", reviews.REVIEW_PURCHASES_SQL),
    ("build_star_schema", exports.STAR_SCHEMA_FACT_SQL),
])
def test_job_matches_sql(spark, folder, name, sql):
    root = data_root() / folder
    assert_same(rows(getattr(jobs, name)(spark, str(root))), sql_rows(duck(root), sql))


def test_restating_again_moves_nothing(spark, scratch_dir):
    orders, items, updates = (read_table(spark, str(data_root() / "sf0.001"), n)
                              for n in ("retail_orders", "order_items", "order_updates"))
    published = f"{scratch_dir}/revenue"
    pipelines.publish_daily_revenue(orders, items, published)
    now = changelog.apply_order_updates(orders, updates)
    assert pipelines.restate_daily_revenue(spark, published, now, items).count() > 0
    assert pipelines.restate_daily_revenue(spark, published, now, items).count() == 0


def test_order_documents_hold_every_line_once(spark):
    root = data_root() / "sf0.01"
    documents = jobs.order_documents(spark, str(root))
    assert all(file.endswith(".json.gz") for file in documents.inputFiles())
    flat = documents.select("order_id", "order_date", "order_status", "customer.customer_fname",
                            F.size("lines"), F.get("lines.order_item_id", F.lit(0)), "total")
    assert_same(rows(flat), sql_rows(duck(root), exports.ORDER_DOCUMENT_TOTALS_SQL))


def test_percentiles_keep_their_rank(spark):
    root = data_root() / "sf0.01"
    con = duck(root)
    hours = con.sql("""
        WITH f AS (SELECT order_date, changed_at, row_number() OVER (PARTITION BY order_id ORDER BY seq) AS rn
                   FROM order_updates WHERE op IN ('c', 'u') AND order_status IN ('COMPLETE', 'CLOSED'))
        SELECT strftime(order_date, '%Y-%m'), list((epoch_us(changed_at) - epoch_us(order_date)) / 3600000000.0)
        FROM f WHERE rn = 1 AND order_date IS NOT NULL GROUP BY 1""").fetchall()
    got = {r[0]: r for r in jobs.fulfilment_time_percentiles(spark, str(root)).collect()}
    assert set(got) == {m for m, _ in hours}
    for month, values in hours:
        assert got[month][1] == len(values)
        for q, value in ((0.5, got[month][2]), (0.9, got[month][3])):
            assert sum(v <= value + 1e-9 for v in values) >= (q - 0.01) * len(values)
            assert sum(v >= value - 1e-9 for v in values) >= (1 - q - 0.01) * len(values)


def test_erasure_matches_sql_and_can_be_repeated(spark, scratch_dir):
    root = data_root() / "odd"
    names = ("customers", "retail_orders", "product_reviews")
    for name in names:
        write_zone_table(read_table(spark, str(root), name), scratch_dir, name, "parquet")
    want = sql_rows(duck(root), privacy.ERASED_CUSTOMERS_SQL)
    seen = []
    for _ in range(2):
        result = privacy.erase_inactive_customers(spark, scratch_dir, dt.datetime(2024, 1, 1))
        assert_same(rows(result), want)
        landed = [read_dataset(spark, f"{scratch_dir}/{n}", n, "parquet") for n in names]
        seen.append([t.select(F.count("*"), F.sum(F.hash("*").cast("bigint"))).first() for t in landed])
        assert landed[2].count() == duck(root).sql("SELECT count(*) FROM product_reviews").fetchall()[0][0]
        named = landed[2].join(result.where("erased"), "customer_id", "left_semi")
        assert named.count() == 0
    assert seen[0] == seen[1]


def test_latest_value_on_a_hot_group(spark):
    # made-up events: every seventh row carries a value, one group holds half of the rows
    df = spark.range(2000).select((F.col("id") % 2 * (F.col("id") % 9)).alias("g"), "id",
                                  F.when(F.col("id") % 7 == 0, F.col("id")).alias("v"))
    last: dict[int, int] = {}
    want = []
    for r in sorted(df.collect(), key=lambda r: r.id):
        last[r.g] = r.v if r.v is not None else last.get(r.g)
        want.append((r.id, last[r.g]))
    got = with_latest(df, ["g"], ["id"], "v", "seen", n_partitions=9).select("id", "seen")
    assert sorted(tuple(r) for r in got.collect()) == want


def test_outside_publishing_replaces_its_own_tables_only(spark, scratch_dir):
    first, second = spark.range(5), spark.range(3).withColumn("list", F.array("id"))
    publish_with_connector(spark, {"a": first, "b": first}, "shop", "orc", prefix=f"{scratch_dir}/")
    got = publish_with_connector(spark, {"b": second}, "shop", "orc", {"compression": "zlib"}, prefix=f"{scratch_dir}/")
    assert rows(got) == [("shop.b", 3, 2)]
    assert spark.read.orc(f"{scratch_dir}/shop.a").count() == 5


def test_rare_fields_of_a_document_database_are_found(spark, scratch_dir):
    # made-up documents: one field only occurs in the last of them, one is empty everywhere
    spark.range(1000).select("id", F.when(F.col("id") == 999, "x").alias("rare"), F.array().alias("none")).coalesce(1) \
        .write.json(f"{scratch_dir}/things")
    got = rows(scan_document_database(JsonCollections(spark, scratch_dir)))
    assert got == [("things", "id", 1000, 1000), ("things", "none", 1000, 1000), ("things", "rare", 1000, 1)]


def test_erasure_reaches_the_tables_of_the_last_ingestion(spark, scratch_dir):
    names = ("customers", "retail_orders", "product_reviews")
    snapshot = snapshot_folder(scratch_dir)
    for name, df in read_tables(spark, str(data_root() / "sf0.001"), names).items():
        write_zone_table(df, snapshot, name, "parquet")
    make_current(spark, scratch_dir, {name: f"{snapshot}/{name}" for name in names})
    gone = privacy.erase_inactive_customers(spark, scratch_dir, dt.datetime(2024, 1, 1)).where("erased")
    customers = read_zone(spark, scratch_dir, ["customers"], "parquet")["customers"]
    assert gone.count() > 0
    assert customers.join(gone.select("customer_id"), "customer_id").where("customer_lname IS NOT NULL").count() == 0
