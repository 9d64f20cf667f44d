"""Sources and sinks: CSV round trips, null tokens, zones, text objects,
warehouse replaces and loads, JDBC and document sources."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import uuid

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import types as T

from storeline import schemas
from storeline.functions.columns import PANDAS_NULL_TOKENS
from storeline.sinks import warehouse
from storeline.sinks.files import write_dataset, write_zone_table
from storeline.sources.documents import JsonCollections
from storeline.sources.files import read_csv_positional, read_csv_table, read_text_objects
from storeline.sources.relational import CatalogDatabase, JdbcDatabase, text_slices
from storeline.sources.zones import list_datasets, read_zone, scan_zone

AWKWARD = ["a,b", 'say "hi"', "two\nlines", "back\\slash", "  padded  ", "Peña", "Peña", "",
           None, "NA", "Null", "😀 emoji"]


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    rows = [(i, v, dt.datetime(2024, 1, 2, 3, 4, 5, 123456), decimal.Decimal("12.30"))
            for i, v in enumerate(AWKWARD)]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("s", T.StringType()),
                           T.StructField("ts", T.TimestampNTZType()),
                           T.StructField("m", T.DecimalType(18, 2))])
    df = spark.createDataFrame(rows, schema)
    write_dataset(df, f"{scratch_dir}/t", fmt="csv")
    back = read_csv_table(spark, f"{scratch_dir}/t", schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_pandas_null_tokens_and_declared_types(spark, scratch_dir):
    path = os.path.join(scratch_dir, "items.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("zip,qty,name\n00725,1.0,NA\n,3,None\n00001,NULL,null\n")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("qty", T.LongType()),
                           T.StructField("zip", T.StringType())])
    got = read_csv_table(spark, path, schema, null_tokens=PANDAS_NULL_TOKENS).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(None, 1, "00725"), (None, 3, None), (None, None, "00001")], key=repr)


@pytest.mark.parametrize("bad", ["3.5", "three"])
def test_bad_integer_fails_the_read(spark, scratch_dir, bad):
    path = os.path.join(scratch_dir, "bad.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(f"qty\n1\n{bad}\n")
    schema = T.StructType([T.StructField("qty", T.LongType())])
    with pytest.raises(Exception):
        read_csv_table(spark, path, schema).collect()


def test_zone_reads_direct_children_only(spark, scratch_dir):
    zone = f"{scratch_dir}/landing/shop"
    dept = spark.createDataFrame([(1, "Golf"), (2, None)], "department_id bigint, department_name string")
    write_zone_table(dept, zone, "departments")
    write_dataset(dept.coalesce(1), f"{scratch_dir}/single", fmt="csv")
    part = [p for p in os.listdir(f"{scratch_dir}/single") if p.startswith("part-")][0]
    os.rename(f"{scratch_dir}/single/{part}", f"{zone}/categories_file")
    write_zone_table(dept, f"{scratch_dir}/landing/shop2", "orders")
    write_dataset(dept, f"{zone}/_staging", fmt="csv")
    write_dataset(dept, f"{zone}/.hidden", fmt="csv")
    assert sorted(list_datasets(spark, zone)) == ["categories_file", "departments"]
    assert sorted(map(tuple, scan_zone(spark, zone).collect())) == [
        ("categories_file", 2), ("departments", 2)]
    with pytest.raises(KeyError):
        read_zone(spark, zone, ["orders"])


def test_text_objects_are_read_whole(spark, scratch_dir):
    # Made-up documents for the test.
    texts = {"a.txt": "line one\nline two\n\n", "b.txt": "emoji 😀\r\nend"}
    for name, text in texts.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    got = {r.object_name: r.content for r in read_text_objects(spark, scratch_dir).collect()}
    assert got == texts


def test_text_objects_are_found_in_folders_and_by_name(spark, scratch_dir):
    for name in ("a.txt", "x/b.txt", "x/y/c.txt", "x/d.md", "x/_e.txt", "_z/f.txt"):
        os.makedirs(os.path.dirname(f"{scratch_dir}/{name}"), exist_ok=True)
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8") as f:
            f.write(f"text of {name}")
    found = read_text_objects(spark, scratch_dir)
    assert found.inputFiles() == []  # the driver lists no objects
    assert {tuple(r) for r in found.collect()} == {
        (n.rsplit("/", 1)[-1], f"text of {n}") for n in ("a.txt", "x/b.txt", "x/y/c.txt", "x/d.md")}
    by_name = read_text_objects(spark, f"file:{scratch_dir}", pattern="*.md").collect()
    assert [r.object_name for r in by_name] == ["d.md"]


def test_warehouse_replace_and_report(spark):
    db = f"wh_{uuid.uuid4().hex[:8]}"
    nine = spark.range(9).selectExpr("id", "cast(id AS string) AS s")
    warehouse.replace_table(spark, nine, db, "t")
    warehouse.replace_table(spark, nine, db, "sibling")
    warehouse.replace_table(spark, nine.limit(2), db, "t")
    warehouse.replace_table(spark, nine.limit(0), db, "empty")
    report = {r.table_name: (r.n_rows, r.n_columns)
              for r in warehouse.load_report(spark, db, ["t", "sibling", "empty"]).collect()}
    assert report == {"t": (2, 2), "sibling": (9, 2), "empty": (0, 2)}


def test_warehouse_conforms_nested_columns(spark):
    db = f"wh_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([(1, [1, 2], {"x": 1})], "id bigint, a array<int>, m map<string,int>")
    name = warehouse.replace_table(spark, df, db, "nested")
    row = spark.table(name).first()
    assert json.loads(row.a) == [1, 2] and json.loads(row.m) == {"x": 1}


def test_positional_csv_load_and_failure_keeps_old_rows(spark, scratch_dir):
    db = f"wh_{uuid.uuid4().hex[:8]}"
    warehouse.ensure_database(spark, db)
    spark.createDataFrame([(7, "old")], "department_id bigint, department_name string") \
        .write.format("parquet").saveAsTable(warehouse.qualified(db, "departments"))
    good = os.path.join(scratch_dir, "good.csv")
    with open(good, "w", encoding="utf-8") as f:
        f.write('id,label\n1,"Golf, clubs"\n2,\n')
    got = warehouse.load_csv_into_table(spark, good, db, "departments").collect()
    assert sorted(map(tuple, got), key=repr) == [(1, "Golf, clubs"), (2, None)]
    bad = os.path.join(scratch_dir, "bad.csv")
    with open(bad, "w", encoding="utf-8") as f:
        f.write("id,label\nx,Broken\n")
    with pytest.raises(Exception):
        warehouse.load_csv_into_table(spark, bad, db, "departments")
    assert sorted(map(tuple, spark.table(warehouse.qualified(db, "departments")).collect()),
                  key=repr) == [(1, "Golf, clubs"), (2, None)]
    with pytest.raises(Exception):
        warehouse.load_csv_into_table(spark, good, db, "no_such_table")


def test_catalog_source_skips_views(spark):
    db = f"src_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    spark.range(3).write.format("parquet").saveAsTable(f"{db}.numbers")
    spark.sql(f"CREATE VIEW {db}.evens AS SELECT * FROM {db}.numbers WHERE id % 2 = 0")
    source = CatalogDatabase(spark, db)
    assert source.list_tables() == ["numbers"]
    assert source.read("numbers").count() == 3


def test_jdbc_source_reads_partitioned_with_nulls(spark):
    url = f"jdbc:derby:memory:shop{uuid.uuid4().hex[:8]};create=true"
    rows = [(i, f"name {i}") for i in range(1, 21)] + [(None, "no key"), (1000, "far")]
    df = spark.createDataFrame(rows, "customer_id bigint, customer_fname string")
    df.write.option("createTableColumnTypes", "customer_fname VARCHAR(64)") \
        .jdbc(url, "APP.CUSTOMERS", mode="overwrite")
    df.limit(0).write.option("createTableColumnTypes", "customer_fname VARCHAR(64)") \
        .jdbc(url, "APP.EMPTY_ONE", mode="overwrite")
    source = JdbcDatabase(spark, url.replace(";create=true", ""), "APP",
                          partition_columns={"customers": "customer_id"}, num_partitions=4)
    assert source.list_tables() == ["customers", "empty_one"]
    got = source.read("customers")
    assert got.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(rows, key=repr)
    assert source.read("empty_one").count() == 0


def test_json_collections_union_fields(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "reviews")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        f.write('{"_id":{"$oid":"aa"},"a":1,"n":{"x":1},"t":[1]}\n')
        f.write('{"_id":{"$oid":"bb"},"a":"s","z":2.5}\n')
    source = JsonCollections(spark, scratch_dir)
    assert source.list_collections() == ["reviews"]
    df = source.read("reviews")
    assert set(df.columns) == {"_id", "a", "n", "t", "z"}
    got = {r["_id"]: r for r in df.collect()}
    assert got["aa"]["a"] == "1" and got["bb"]["a"] == "s"
    assert got["bb"]["n"] is None and got["aa"]["z"] is None


def test_declared_schemas_cover_source_tables(spark):
    from conftest import data_root
    from storeline.sources.tables import read_table
    root = str(data_root() / "sf0.001")
    for name, schema in schemas.TABLES.items():
        assert read_table(spark, root, name).schema == schema


def test_csv_numbers_finer_than_their_type_fail(spark, scratch_dir):
    # made-up prices and counts
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("price", T.DecimalType(18, 2))])
    for i, (n, price, good) in enumerate([("3.0", "1.230", True), ("3.00000000001", "1.23", False), ("3", "1.239", False)]):
        path = f"{scratch_dir}/{i}.csv"
        Path(path).write_text(f"n,price\n{n},{price}\n")
        if good:
            assert [(r.n, str(r.price)) for r in read_csv_table(spark, path, schema).collect()] == [(3, "1.23")]
        else:
            with pytest.raises(Exception, match="bad value"):
                read_csv_table(spark, path, schema).collect()


def test_whole_numbers_in_many_spellings(spark, scratch_dir):
    # made-up counts
    schema = T.StructType([T.StructField("n", T.LongType())])
    good = {"7": 7, "7.": 7, "7.000": 7, "70.0": 70, "+7": 7, " 7 ": 7, "-7.0 ": -7, "1e3": 1000, ".0": 0, "-0.0": 0,
            "9223372036854775807.0": 9223372036854775807, "NA": None}
    Path(f"{scratch_dir}/good.csv").write_text("\n".join(["n", *good]))
    read = read_csv_table(spark, f"{scratch_dir}/good.csv", schema, null_tokens=PANDAS_NULL_TOKENS)
    assert [r.n for r in read.collect()] == list(good.values())
    for i, bad in enumerate(("7..0", "1.2.0", ".", "-", "70.01", "9223372036854775808")):
        Path(f"{scratch_dir}/bad{i}.csv").write_text(f"n\n{bad}\n")
        with pytest.raises(Exception, match="bad value"):
            read_csv_table(spark, f"{scratch_dir}/bad{i}.csv", schema).collect()


def test_null_tokens_are_looked_up_once_for_each_value(spark, scratch_dir):
    Path(f"{scratch_dir}/t.csv").write_text("n,price\n3.0,1.25\n")
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("price", T.DecimalType(18, 2))])
    read = read_csv_table(spark, f"{scratch_dir}/t.csv", schema, null_tokens=PANDAS_NULL_TOKENS)
    assert read._jdf.queryExecution().optimizedPlan().toString().count("INSET") == len(schema)


def test_large_csv_files_are_read_in_parts_unless_a_field_spans_lines(spark, scratch_dir):
    rows = [(i, v) for i in range(3000) for v in ("plain", 'say "hi", you', "", None, " padded ", "é😀")]
    odd = {"plain": [], "feed": [(-1, "two\nlines")], "return": [(-1, "a\rb")], "quotes": [(-1, '"\n"'), (-2, '"')]}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for name, more in odd.items():
            df = spark.createDataFrame(rows + more, "id bigint, s string").coalesce(1)
            write_dataset(df, f"{scratch_dir}/{name}", fmt="csv")
            back = read_csv_table(spark, f"{scratch_dir}/{name}", df.schema, large_file=20_000)
            assert (back.rdd.getNumPartitions() > 3) == (name == "plain")
            assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
            by_place = read_csv_positional(spark, f"{scratch_dir}/{name}", df.schema, large_file=20_000)
            assert by_place.count() == len(rows + more)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_a_stopped_replace_leaves_the_old_rows(spark, monkeypatch):
    db = f"wh_{uuid.uuid4().hex[:8]}"
    target = warehouse.replace_table(spark, spark.range(9), db, "t")
    failing = spark.range(50).selectExpr("if(id = 40, raise_error('lost'), id) AS id")
    with pytest.raises(Exception, match="lost"):
        warehouse.replace_table(spark, failing, db, "t")
    assert spark.table(target).count() == 9
    with monkeypatch.context() as stop:
        stop.setattr(warehouse, "_point_to", lambda *_: 1 / 0)  # all new rows are written by then
        with pytest.raises(ZeroDivisionError):
            warehouse.replace_table(spark, spark.range(4), db, "t")
    assert spark.table(target).count() == 9
    warehouse.replace_table(spark, spark.table(target).where("id < 5"), db, "t")  # from its own rows
    assert spark.table(target).count() == 5
    warehouse.replace_table(spark, spark.range(2).selectExpr("id", "'x' AS added"), db, "t")
    assert spark.table(target).columns == ["id", "added"] and spark.table(target).count() == 2


class SqlShop(JdbcDatabase):
    """Answers the catalog and boundary queries from DuckDB, which shares PostgreSQL's information schema."""

    def __init__(self, con, **named):
        super().__init__(None, "jdbc:postgresql://made-up/shop", "main", num_partitions=5, **named)
        self.con = con

    def list_tables(self):
        self._names = {r[0].lower(): r[0] for r in self.con.sql("SELECT table_name FROM information_schema.tables").fetchall()}
        return sorted(self._names)

    def _query(self, sql):
        return self.con.sql(sql).fetchall()


def test_jdbc_slices_come_from_the_primary_key():
    con = duckdb.connect()
    con.sql("""CREATE TABLE "Orders" (note varchar, order_id bigint PRIMARY KEY)""")
    con.sql("""INSERT INTO "Orders" SELECT 'n', range * 3 FROM range(100)""")
    con.sql("CREATE TABLE codes (code varchar, part int, PRIMARY KEY (code, part))")
    con.sql("INSERT INTO codes SELECT 'it''s ' || chr(97 + (range % 20)::int), range FROM range(500)")
    con.sql("CREATE TABLE labels AS SELECT if(range % 4 = 0, NULL, if(range % 4 = 1, 'hot', 'l' || range)) AS label FROM range(400)")
    shop = SqlShop(con, partition_columns={"labels": "label"})
    shop.list_tables()
    assert shop.slices("orders") == {"partitionColumn": "order_id", "lowerBound": "0", "upperBound": "297", "numPartitions": "5"}
    for table, n in (("codes", 500), ("labels", 400)):
        slices = shop.slices(table)
        sizes = [con.sql(f"SELECT count(*) FROM {table} WHERE {s}").fetchall()[0][0] for s in slices]
        assert len(slices) >= 4 and sum(sizes) == n and max(sizes) < n / 2
        assert con.sql(f"SELECT count(*) FROM {table} WHERE {' OR '.join(f'({s})' for s in slices)}").fetchall()[0][0] == n
    con.sql("CREATE TABLE keyless (a int)")
    assert SqlShop(con).slices("keyless") == {}


def test_text_slices_quote_their_bounds():
    assert text_slices("`k`", [], True) == ["1 = 1"]
    assert text_slices("`k`", ["a\\'b", "a\\'b"], True) == ["`k` < 'a\\\\''b' OR `k` IS NULL", "`k` >= 'a\\\\''b'"]
