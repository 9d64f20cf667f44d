"""Landing, gold build, refresh, increments and exports through the library."""

from __future__ import annotations

import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from helpers import assert_same, duck, plan_text, rows, sql_rows
from storeline import schemas
from storeline.plans import pipelines, reports
from storeline.sources.relational import CatalogDatabase
from storeline.sources.documents import JsonCollections
from storeline.sources.tables import read_table, read_tables
from storeline.sources.zones import list_datasets, read_zone


def _landing(spark, root, zone):
    for name, df in read_tables(spark, root, pipelines.GOLD_INPUTS).items():
        pipelines.land_table(spark, df, zone, name)


def test_build_gold_through_landing_equals_direct_reports(spark, scratch_dir):
    root = data_root() / "sf0.001"
    _landing(spark, str(root), f"{scratch_dir}/landing")
    db = f"gold_{uuid.uuid4().hex[:8]}"
    summary = pipelines.build_gold(spark, f"{scratch_dir}/landing", f"{scratch_dir}/gold", db)
    assert {r.table_name for r in summary.collect()} == set(reports.REPORT_NAMES)
    con = duck(root)
    for name, sql in [("avg_earning_per_weekday", reports.AVG_EARNING_PER_WEEKDAY_SQL),
                      ("pending_ordersxcustomers", reports.PENDING_ORDERSXCUSTOMERS_SQL),
                      ("full_orders", reports.FULL_ORDERS_SQL)]:
        assert_same(rows(spark.table(f"{db}.{name}")), sql_rows(con, sql))
    assert sorted(list_datasets(spark, f"{scratch_dir}/gold")) == sorted(reports.REPORT_NAMES)


def test_gold_files_are_in_group_key_order(spark, scratch_dir):
    import csv
    import glob
    root = str(data_root() / "sf0.001")
    for name in reports.REPORT_INPUTS["pending_ordersxcustomers"]:
        pipelines.land_table(spark, read_table(spark, root, name), f"{scratch_dir}/landing", name)
    pipelines.refresh_report(spark, f"{scratch_dir}/landing", f"{scratch_dir}/gold",
                             "pending_ordersxcustomers")
    names = []
    for part in sorted(glob.glob(f"{scratch_dir}/gold/pending_ordersxcustomers/part-*")):
        with open(part, encoding="utf-8", newline="") as f:
            names += [row["full_name"] for row in csv.DictReader(f)]
    assert names == sorted(names, key=lambda n: n.encode("utf-8")) and len(names) > 10


def test_landed_text_is_compressed_and_read_back_unchanged(spark, scratch_dir):
    table = spark.createDataFrame([(1, 'a "b",\nc'), (2, ""), (3, None)], "k int, v string")
    landed = pipelines.land_table(spark, table, scratch_dir, "notes")
    assert all(file.endswith(".csv.gz") for file in landed.inputFiles())
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, table.collect()))


def test_missing_input_fails_before_writing(spark, scratch_dir):
    root = str(data_root() / "sf0.001")
    pipelines.land_table(spark, read_table(spark, root, "retail_orders"), f"{scratch_dir}/landing",
                         "retail_orders")
    with pytest.raises(KeyError):
        pipelines.build_gold(spark, f"{scratch_dir}/landing", f"{scratch_dir}/gold", "unused_db")
    assert not os.path.exists(f"{scratch_dir}/gold")


def test_refresh_report_reads_only_its_inputs_and_rejects_unknown_names(spark, scratch_dir):
    root = data_root() / "sf0.001"
    for name in reports.REPORT_INPUTS["pending_ordersxcustomers"]:
        pipelines.land_table(spark, read_table(spark, str(root), name), f"{scratch_dir}/landing", name)
    got = pipelines.refresh_report(spark, f"{scratch_dir}/landing", f"{scratch_dir}/gold",
                                   "pending_ordersxcustomers")
    assert_same(rows(got), sql_rows(duck(root), reports.PENDING_ORDERSXCUSTOMERS_SQL))
    with pytest.raises(ValueError):
        pipelines.refresh_report(spark, f"{scratch_dir}/landing", f"{scratch_dir}/gold", "nope")
    assert sorted(list_datasets(spark, f"{scratch_dir}/gold")) == ["pending_ordersxcustomers"]


def test_document_source_wins_a_name_clash(spark, scratch_dir):
    root = str(data_root() / "sf0.001")
    db = f"src_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    read_table(spark, root, "customers").write.format("parquet").saveAsTable(f"{db}.customers")
    docs = f"{scratch_dir}/docs"
    # Made-up customer documents for the test.
    spark.createDataFrame([(1, "Doc", "Source")], "customer_id bigint, customer_fname string, "
                          "customer_lname string").write.json(f"{docs}/customers")
    summary = pipelines.ingest_to_landing(spark, CatalogDatabase(spark, db),
                                          JsonCollections(spark, docs, oid_ids=False),
                                          f"{scratch_dir}/landing")
    got = {r.table_name: (r.origin, r.n_rows) for r in summary.collect()}
    assert got == {"customers": ("documents", 1)}


def test_a_resumed_build_keeps_its_first_inputs(spark, scratch_dir):
    root = str(data_root() / "sf0.001")
    landing, gold = f"{scratch_dir}/landing", f"{scratch_dir}/gold"
    _landing(spark, root, landing)
    db = f"gold_{uuid.uuid4().hex[:8]}"
    pipelines.build_gold(spark, landing, gold, db, report_names=["full_orders", "pending_ordersxcustomers"], run_id="a")
    spark.sql(f"DROP TABLE {db}.full_orders")
    pipelines.land_table(spark, read_table(spark, root, "retail_orders").limit(3), landing, "retail_orders")
    got = pipelines.build_gold(spark, landing, gold, db, run_id="a")
    tables = read_tables(spark, root, pipelines.GOLD_INPUTS)
    assert {r.table_name: r.n_rows for r in got.collect()} == {
        n: reports.compute_report(n, tables).count() for n in reports.REPORT_NAMES}


def test_increments_land_each_order_once(spark, scratch_dir):
    orders = read_table(spark, str(data_root() / "odd"), "retail_orders")
    landing, state = f"{scratch_dir}/orders", f"{scratch_dir}/_state"
    first = orders.where(F.col("order_id") <= 5000)
    assert pipelines.ingest_orders_increment(spark, first, landing, state) is not None
    mark = pipelines.high_water_mark(spark, state)
    assert pipelines.ingest_orders_increment(spark, first, landing, state) == mark
    pipelines.ingest_orders_increment(spark, orders, landing, state)
    assert rows(pipelines.read_landed_orders(spark, landing)) == rows(orders)


def test_increments_survive_a_stop_before_the_mark(spark, scratch_dir):
    # made-up orders in three batches; the second run stops after writing, before its mark is stored
    orders = [spark.range(a, a + 10).select(F.col("id").alias("order_id"), F.lit("x").alias("note")) for a in (0, 10, 20)]
    landing, state = f"{scratch_dir}/orders", f"{scratch_dir}/_state"
    pipelines.ingest_orders_increment(spark, orders[0], landing, state)
    shutil.copytree(state, f"{scratch_dir}/_kept")
    pipelines.ingest_orders_increment(spark, orders[1], landing, state)
    for batch in (orders[2], orders[1]):
        pipelines.ingest_orders_increment(spark, batch, landing, f"{scratch_dir}/_kept")
    assert sorted(r.order_id for r in spark.read.parquet(landing).collect()) == list(range(30))


def test_export_replaces_previous_export(spark, scratch_dir):
    root = str(data_root() / "sf0.001")
    tables = read_tables(spark, root, reports.REPORT_INPUTS["full_orders"])
    out = f"{scratch_dir}/export"
    pipelines.export_full_orders_by_month(spark, tables, out)
    again = pipelines.export_full_orders_by_month(spark, tables, out)
    assert again.count() == reports.compute_report("full_orders", tables).count()
    months = {d[len("order_month="):] for d in os.listdir(out) if d.startswith("order_month=")}
    assert months == {r.m for r in again.select(F.col("order_month").alias("m")).distinct().collect()
                      if r.m is not None} | ({"__HIVE_DEFAULT_PARTITION__"} & months)


def test_declared_report_schemas(spark):
    assert [f.name for f in schemas.ORDERS.fields] == ["order_id", "order_date", "order_customer_id",
                                                        "order_status"]


class Breaking:
    """A made-up database with one table that can't be read to its end."""

    def __init__(self, tables, bad=None):
        self.tables, self.bad = tables, bad

    def list_tables(self):
        return sorted(self.tables)

    def read(self, name):
        df = self.tables[name]
        return df.select(F.expr("raise_error('connection lost')").cast("bigint").alias("id")) if name == self.bad else df


def test_readers_see_one_ingestion_at_a_time(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    first = {n: spark.range(3).withColumn("of", F.lit("first")) for n in ("a", "b", "c", "gone")}
    later = {n: spark.range(5).withColumn("of", F.lit("later")) for n in ("a", "b", "c", "new")}

    def found():
        return {n: {r["of"] for r in df.collect()} for n, df in read_zone(spark, landing).items()}

    pipelines.ingest_to_landing(spark, Breaking(first), None, landing)
    before = found()
    assert before == {n: {"first"} for n in first}
    with pytest.raises(Exception, match="connection lost"):
        pipelines.ingest_to_landing(spark, Breaking(later, bad="c"), None, landing)
    assert found() == before
    pipelines.ingest_to_landing(spark, Breaking(later), None, landing)
    assert found() == {n: {"later"} for n in later} | {"gone": {"first"}}
    pipelines.land_table(spark, spark.range(1).withColumn("of", F.lit("single")), landing, "a")
    assert found()["a"] == {"single"}


def test_verification_counts_missing_and_extra_rows(spark, scratch_dir):
    rows_a = [(1, "x", [1]), (1, "x", [1]), (2, None, None), (None, "y", []), (4, "é", [None])]
    rows_b = [(1, "x", [1]), (2, "", None), (None, "y", []), (4, "é", [None]), (4, "é", [None])]
    schema = "id bigint, s string, list array<int>"
    for name, found in (("a", rows_b), ("same", rows_a), ("empty", [])):
        pipelines.land_table(spark, spark.createDataFrame(found, schema), scratch_dir, name, "parquet")
    source = {"a": spark.createDataFrame(rows_a, schema), "same": spark.createDataFrame(rows_a, schema),
              "empty": spark.createDataFrame([], schema)}
    got = pipelines.verify_landing(spark, source, scratch_dir, "parquet").collect()
    assert [tuple(r) for r in got] == [("a", 5, 5, 2, 2), ("same", 5, 5, 0, 0), ("empty", 0, 0, 0, 0)]


def test_staged_orders_meet_their_lines_without_a_shuffle(spark, scratch_dir):
    root = str(data_root() / "sf0.01")
    _landing(spark, root, f"{scratch_dir}/landing")
    pipelines.stage_landed(spark, f"{scratch_dir}/landing", f"{scratch_dir}/staged")
    buckets = pipelines.stage_landed(spark, f"{scratch_dir}/landing", f"{scratch_dir}/again")
    staged = pipelines.read_staged(spark, f"{scratch_dir}/again", buckets)
    direct = read_tables(spark, root, pipelines.GOLD_INPUTS)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in ("avg_earning_per_weekday", "best_category_per_department", "favorite_department_per_customer"):
            report = reports.compute_report(name, staged)
            plan = plan_text(report)
            assert "SortMergeJoin" in plan
            assert "hashpartitioning(order_id" not in plan and "hashpartitioning(order_item_order_id" not in plan
            assert "hashpartitioning(order_id" in plan_text(reports.compute_report(name, direct))
            assert_same(rows(report), rows(reports.compute_report(name, direct)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
