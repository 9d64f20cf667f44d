"""Change-log jobs, the SCD2 merge and the distributed ordered operators."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_root
from helpers import assert_same, duck, rows, sql_rows
from storeline.operators.ranking import global_row_number, ntile_from_rank, with_previous
from storeline.plans import changelog, jobs
from storeline.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("apply_order_updates", changelog.APPLY_ORDER_UPDATES_SQL),
    ("order_status_history", changelog.ORDER_STATUS_HISTORY_SQL),
])
def test_change_log_matches_sql(spark, folder, name, sql):
    root = data_root() / folder
    assert_same(rows(getattr(jobs, name)(spark, str(root))), sql_rows(duck(root), sql))


def test_apply_order_updates_is_idempotent(spark, scratch_dir):
    root = str(data_root() / "sf0.001")
    first = rows(jobs.apply_order_updates(spark, root, out=f"{scratch_dir}/a"))
    second = rows(jobs.apply_order_updates(spark, root, out=f"{scratch_dir}/a"))
    assert first == second


def _hot_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    # One key holds about a third of the rows.
    return [(1 if rnd.random() < 0.34 else rnd.randint(2, 60), i, rnd.randint(0, 50)) for i in range(n)]


def test_with_previous_matches_a_window_on_a_hot_key(spark):
    df = spark.createDataFrame(_hot_rows(), "k bigint, pos bigint, v bigint")
    got = rows(with_previous(df, "k", ["pos"], ["v", "pos"], n_partitions=7))
    w = Window.partitionBy("k").orderBy("pos")
    want = rows(df.select("k", "pos", "v", F.lag("v").over(w).alias("prev_v"),
                          F.lag("pos").over(w).alias("prev_pos")))
    assert got == want


def test_global_row_number_and_ntile(spark):
    df = spark.createDataFrame(_hot_rows(1003), "k bigint, pos bigint, v bigint")
    order = [F.col("v").desc(), F.col("pos").asc()]
    got = rows(global_row_number(df, order, name="rn", total="n", n_partitions=5)
               .select("pos", "rn", ntile_from_rank(F.col("rn"), F.col("n"), 5).alias("tile")))
    w = Window.orderBy(*order)
    want = rows(df.select("pos", F.row_number().over(w).alias("rn"), F.ntile(5).over(w).alias("tile")))
    assert got == want


CUSTOMER = "customer_id bigint, city string, street string"


def test_scd2_merge_and_rerun(spark):
    # Made-up customers for the test.
    start, snap_at = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    dim = spark.createDataFrame(
        [(1, "Austin", "1 Elm", start, None, True), (2, "Reno", None, start, None, True),
         (3, "Miami", "3 Oak", start, None, True),
         (4, "Old", "4 Ash", dt.datetime(2023, 1, 1), start, False),
         (4, "Caguas", "4 Ash", start, None, True)],
        f"{CUSTOMER}, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")
    snapshot = spark.createDataFrame(
        [(1, "Austin", "1 Elm"), (2, "Reno", "2 New"), (4, "Caguas", "4 Ash"), (5, "Ponce", None)],
        CUSTOMER)
    merged = changelog.scd2_merge(dim, snapshot, "customer_id", ["city", "street"], snap_at)
    got = rows(merged)
    assert got == sorted([
        (1, "Austin", "1 Elm", start, None, True),
        (2, "Reno", None, start, snap_at, False),
        (2, "Reno", "2 New", snap_at, None, True),
        (3, "Miami", "3 Oak", start, snap_at, False),
        (4, "Old", "4 Ash", dt.datetime(2023, 1, 1), start, False),
        (4, "Caguas", "4 Ash", start, None, True),
        (5, "Ponce", None, snap_at, None, True),
    ], key=lambda r: tuple((v is None, repr(v) if not isinstance(v, int) else v) for v in r))
    again = changelog.scd2_merge(spark.createDataFrame(got, merged.schema), snapshot,
                                 "customer_id", ["city", "street"], snap_at)
    assert rows(again) == got


def test_a_hot_customer_is_split_between_tasks(spark):
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        orders, customers = (read_table(spark, str(data_root() / "sf0.01"), n) for n in ("retail_orders", "customers"))
        # made-up share: half of all orders belong to the guest account
        orders = orders.withColumn("order_customer_id", F.when(F.col("order_id") % 2 == 0, 1).otherwise(F.col("order_customer_id")))
        wide = orders.repartition(8).join(customers, F.col("order_customer_id") == F.col("customer_id"))
        wide.collect()
        assert "skew=true" in wide._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
