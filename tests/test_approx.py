"""Approximate aggregates, sampling and basket mining against exact answers."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from helpers import duck
from storeline import schemas
from storeline.operators import itemsets, model
from storeline.plans import jobs, sales

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_within_five_percent(spark, folder):
    root = data_root() / folder
    exact = dict(duck(root).sql(
        "SELECT strftime(order_date, '%Y-%m'), count(DISTINCT order_customer_id) FROM retail_orders "
        "WHERE order_date IS NOT NULL AND order_customer_id IS NOT NULL GROUP BY 1").fetchall())
    got = dict(map(tuple, jobs.approx_distinct_customers_per_month(spark, str(root)).collect()))
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, month


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_value_quantiles_meet_rank_rule(spark, folder):
    root = data_root() / folder
    values = [float(v) for (v,) in duck(root).sql(
        "SELECT coalesce(sum(order_item_subtotal), 0) FROM retail_orders JOIN order_items "
        "ON order_id = order_item_order_id WHERE order_status = 'COMPLETE' GROUP BY order_id").fetchall()]
    n = len(values)
    got = dict(map(tuple, jobs.approx_order_value_quantiles(spark, str(root)).collect()))
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        assert sum(x <= v for x in values) >= (q - 0.01) * n
        assert sum(x >= v for x in values) >= (1 - q - 0.01) * n
        assert v in values


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_products(spark, folder):
    root = data_root() / folder
    counts = dict(duck(root).sql(
        "SELECT order_item_product_id, count(*) FROM order_items GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = dict(map(tuple, jobs.approx_heavy_products(spark, str(root)).collect()))
    for product, c in counts.items():
        if c > 0.01 * total:
            assert product in got
        if c < 0.005 * total:
            assert product not in got
    for product, est in got.items():
        assert abs(est - counts[product]) <= 0.001 * total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stratified_sample_sizes_and_reruns(spark, folder):
    root = data_root() / folder
    strata = Counter(s for (s,) in duck(root).sql("SELECT order_status FROM retail_orders").fetchall())
    sample = jobs.stratified_order_sample(spark, str(root))
    rows = sample.collect()
    assert len({r.order_id for r in rows}) == len(rows)
    drawn = Counter(r.order_status for r in rows)
    for status, n in strata.items():
        assert abs(drawn.get(status, 0) - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1, status
    again = jobs.stratified_order_sample(spark, str(root)).repartition(3)
    assert sorted(r.order_id for r in again.collect()) == sorted(r.order_id for r in rows)


def _baskets(root) -> list[frozenset]:
    pairs = duck(root).sql(
        "SELECT DISTINCT order_id, order_item_product_id FROM retail_orders JOIN order_items "
        "ON order_id = order_item_order_id WHERE order_status = 'COMPLETE'").fetchall()
    by_order: dict[int, set] = {}
    for o, p in pairs:
        by_order.setdefault(o, set()).add(p)
    return [frozenset(s) for s in by_order.values()]


def _support_counts(baskets, min_count) -> Counter:
    counts: Counter = Counter()
    for b in baskets:
        items = sorted(b)
        for k in range(1, len(items) + 1):
            for subset in itertools.combinations(items, k):
                counts[subset] += 1
    return Counter({s: c for s, c in counts.items() if c >= min_count})


def test_frequent_itemsets_and_rules_brute_force(spark):
    root = data_root() / "sf0.001"
    baskets = _baskets(root)
    n = len(baskets)
    expected = _support_counts(baskets, math.ceil(0.001 * n - 1e-9))
    got = {tuple(r["items"]): r["freq"] for r in jobs.frequent_itemsets(spark, str(root)).collect()}
    assert got == dict(expected)
    rules = {(tuple(r["antecedent"]), r["consequent"]): r
             for r in jobs.association_rules(spark, str(root)).collect()}
    want = {}
    for s, c in expected.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = c / expected[x]
            if conf >= 0.1:
                want[(x, y)] = (conf, conf / (expected[(y,)] / n), c / n)
    assert set(rules) == set(want)
    for k, (conf, lift, support) in want.items():
        assert rules[k]["confidence"] == pytest.approx(conf)
        assert rules[k]["lift"] == pytest.approx(lift)
        assert rules[k]["support"] == pytest.approx(support)


def test_basket_pairs_from_made_up_orders(spark):
    rows = [(o, p) for o, ps in {1: [1, 2, 3], 2: [1, 2], 3: [2, 1, 1], 4: [3], 5: [1, 2, 3]}.items()
            for p in ps]
    lines = spark.createDataFrame(rows, "order_id bigint, product bigint")
    transactions = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product")).alias("items"))
    got = sorted(map(tuple, itemsets.basket_pairs(transactions, 2).collect()))
    assert got == [(1, 2, 4), (1, 3, 2), (2, 3, 2)]


def test_basket_pairs_keep_the_exact_limit_and_large_baskets(spark):
    # made-up orders: one pair in exactly 5 of 1,050; then five equal baskets of 40 products
    few = spark.range(1050).select(F.col("id").alias("order_id"), F.when(F.col("id") < 5, F.array(F.lit(1), F.lit(2)))
                                   .otherwise(F.array(F.col("id") + 10)).cast("array<bigint>").alias("items"))
    assert [tuple(r) for r in itemsets.basket_pairs(few, 5).collect()] == [(1, 2, 5)]
    bulk = spark.range(5).select(F.col("id").alias("order_id"), F.sequence(F.lit(1), F.lit(40)).alias("items"))
    assert itemsets.basket_pairs(bulk, 5).count() == 780


def _single_line_orders(spark, n):
    def table(schema, **columns):
        return spark.range(n).select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])

    return (table(schemas.ORDERS, order_id=F.col("id"), order_status=F.lit("COMPLETE")),
            table(schemas.ORDER_ITEMS, order_item_id=F.col("id"), order_item_order_id=F.col("id"),
                  order_item_product_id=F.col("id") % 7, order_item_subtotal=F.lit(2)))


def test_a_task_groups_a_bounded_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(model, "LINES_PER_TASK", 100)
    orders, items = _single_line_orders(spark, 3000)
    per_task = [r["count"] for r in itemsets.baskets(orders, items).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 3000 and max(per_task) <= 200


def test_basket_sizes_of_a_large_table_are_grouped_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(model, "LINES_PER_TASK", 100)
    sizes = sales.basket_size_distribution(*_single_line_orders(spark, 3000))
    assert [tuple(r) for r in sizes.collect()] == [(1, 3000, 6000)]
    assert "REPARTITION_BY_NUM" in sizes._jdf.queryExecution().toString()
