"""The shop's batch pipelines.

* ``ingest_to_landing``: snapshot every base table of the relational source
  and every collection of the document source into the landing zone.
* ``build_gold``: read the landing zone, compute the five reports once each,
  publish them to the warehouse and write them to the gold zone.
* ``refresh_report``: rebuild one report from only the landed tables it needs.
* ``full_refresh``: ingestion, then the gold build only if ingestion succeeded.
* ``ingest_orders_increment``: append orders above a stored high-water mark.
* ``export_full_orders_by_month`` and ``backfill_daily_revenue``: partitioned
  outputs that replace whole partitions.

Every write replaces one dataset or table; the driver only handles names,
schemas and row counts.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline import schemas
from storeline.functions.columns import COMPLETE, calendar_day, month_text, status_is
from storeline.operators.grouping import sum_or_zero
from storeline.operators.model import order_lines
from storeline.plans import reports
from storeline.plans.changelog import APPLY_ORDER_UPDATES_SQL
from storeline.session import work_dir
from storeline.sinks import warehouse
from storeline.sinks.files import flatten_for_text, write_dataset, write_zone_table
from storeline.sinks.staging import bucket_count, read_bucketed, write_bucketed
from storeline.sources.zones import (has_manifest, list_datasets, make_current, path_exists, read_dataset, read_zone,
                                     snapshot_folder)

SUMMARY_SCHEMA = "table_name string, origin string, n_rows bigint, n_columns int"
GOLD_INPUTS = ("retail_orders", "order_items", "customers", "products", "categories",
               "departments")


def plan_ingestion(relational, documents) -> dict[str, str]:
    """Table name -> origin. A name in both sources is taken from the documents.
    Either source may be None."""
    plan = {name: "relational" for name in relational.list_tables()} if relational else {}
    plan.update({name: "documents" for name in documents.list_collections()} if documents else {})
    return plan


def land_table(spark: SparkSession, df: DataFrame, landing: str, name: str,
               fmt: str = "csv") -> DataFrame:
    """Replace dataset ``name`` in the landing zone and return it as read back
    under the landed table's own schema (nested columns as JSON text)."""
    path = write_zone_table(df, landing, name, fmt, compress=True)
    if has_manifest(spark, landing):
        make_current(spark, landing, {name: path})
    return read_dataset(spark, path, name, fmt, schema=df.schema)


def ingest_to_landing(spark: SparkSession, relational, documents, landing: str,
                      fmt: str = "csv") -> DataFrame:
    """Land every source table; returns (table_name, origin, n_rows, n_columns).

    The plan, including which source wins a name clash, is fixed before the
    first write. All tables become visible to readers of the zone at once, after
    the last is written; if the ingestion stops before, readers go on finding
    the tables of the one before. Row counts are read back from the landing zone.
    """
    plan = plan_ingestion(relational, documents)
    sources = {"relational": relational, "documents": documents}
    snapshot = snapshot_folder(landing)

    def land(name: str) -> tuple[str, str, int, int]:
        df = sources[plan[name]].read(name)
        landed = read_dataset(spark, write_zone_table(df, snapshot, name, fmt, compress=True), name, fmt, schema=df.schema)
        return name, plan[name], landed.count(), len(landed.columns)

    summary = _side_by_side(land, plan)
    make_current(spark, landing, {name: f"{snapshot}/{name}" for name in plan})
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def verify_landing(spark: SparkSession, source: Mapping[str, DataFrame], landing: str,
                   fmt: str = "csv") -> DataFrame:
    """Compare every source table with its landed copy: table_name, n_source, n_landed, n_missing, n_extra.

    Rows match if all columns are equal, nulls and nested values included, and
    each matches at most one other, so repeated rows must be landed as often.
    A changed row is both missing and extra.
    """
    landed = list_datasets(spark, landing)
    found = []
    for name, df in source.items():
        copy = read_dataset(spark, landed[name], name, fmt, schema=df.schema)
        sides = flatten_for_text(df).withColumn("_side", F.lit(1)).unionByName(
            flatten_for_text(copy).withColumn("_side", F.lit(-1)))
        rows = sides.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
            F.count_if(F.col("_side") == 1).alias("_source"), F.count_if(F.col("_side") == -1).alias("_landed"))
        found.append(rows.agg(
            F.lit(name).alias("table_name"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n) for n, c in (
                ("n_source", F.col("_source")), ("n_landed", F.col("_landed")),
                ("n_missing", F.greatest(F.col("_source") - F.col("_landed"), F.lit(0))),
                ("n_extra", F.greatest(F.col("_landed") - F.col("_source"), F.lit(0))))]))
    return reduce(DataFrame.unionAll, found)


def _markers(gold: str, run_id: str) -> str:
    return f"{gold.rstrip('/')}/_runs/{run_id}"


def build_gold(spark: SparkSession, landing: str, gold: str, database: str,
               fmt: str = "csv", report_names: Sequence[str] = reports.REPORT_NAMES,
               run_id: str | None = None) -> DataFrame:
    """Compute the reports from landing, publish them and write the gold zone.

    The landed tables are parsed once into typed staging copies. Each report is
    computed once: it is published to the warehouse (written, then shown),
    and the gold dataset is written from the published table. Reports do not
    depend on each other and are built side by side. A missing input table
    fails before anything is written.

    With ``run_id``, a stopped build can be resumed under the same id. All its
    reports come from the inputs that the first attempt staged, whatever has
    landed since, and a finished report is skipped only while its warehouse
    table still holds the same rows.
    """
    for name in report_names:
        if name not in reports.REPORT_INPUTS:
            raise ValueError(f"unknown report {name!r}")
    run = _markers(gold, run_id) if run_id else None
    tables = _staged_inputs(spark, landing, fmt, run)

    def build(name: str) -> None:
        table = warehouse.qualified(database, name)
        if run and path_exists(spark, f"{run}/{name}") and spark.catalog.tableExists(f"{database}.{name}"):
            if spark.read.text(f"{run}/{name}").first()[0] == _content(spark.table(table)):
                return
        warehouse.replace_table(spark, reports.compute_report(name, tables), database, name)
        write_zone_table(reports.in_presentation_order(name, spark.table(table)), gold, name, fmt, reports.is_bulk(name))
        if run:
            _mark(spark, f"{run}/{name}", _content(spark.table(table)))

    _side_by_side(build, report_names)
    return warehouse.load_report(spark, database, report_names)


def _side_by_side(job: Callable[[str], object], names: Iterable[str], at_once: int = 4) -> list:
    """Run a job for each name, some at once; results in order of the names, the first error is raised."""
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(job, names))


#: The column that the reports join each large table on.
STAGED_BY = {"retail_orders": "order_id", "order_items": "order_item_order_id"}


def stage_landed(spark: SparkSession, landing: str, folder: str, fmt: str = "csv") -> int:
    """Write typed Parquet copies of the landed tables to ``folder``.

    Orders and their lines are put in buckets of the order id, so the reports that
    join them need no shuffle for it. Returns the number of buckets.
    """
    landed = read_zone(spark, landing, GOLD_INPUTS, fmt)
    paths = list_datasets(spark, landing)
    buckets = bucket_count(spark, *(paths[name] for name in STAGED_BY))

    def stage(name: str) -> None:
        if name in STAGED_BY:
            write_bucketed(landed[name], f"{folder}/{name}", STAGED_BY[name], buckets)
        else:
            landed[name].write.parquet(f"{folder}/{name}")

    _side_by_side(stage, GOLD_INPUTS)
    return buckets


def read_staged(spark: SparkSession, folder: str, buckets: int) -> dict[str, DataFrame]:
    """The tables that ``stage_landed`` wrote."""
    return {name: read_bucketed(spark, f"{folder}/{name}", schemas.TABLES[name], STAGED_BY[name], buckets)
            if name in STAGED_BY else spark.read.parquet(f"{folder}/{name}") for name in GOLD_INPUTS}


def _staged_inputs(spark: SparkSession, landing: str, fmt: str, run: str | None) -> dict[str, DataFrame]:
    """Staged copies of the landed tables; those of a run are made once and reused."""
    if run and path_exists(spark, f"{run}/inputs"):
        buckets, folder = spark.read.text(f"{run}/inputs").first()[0].split(" ", 1)
        return read_staged(spark, folder, int(buckets))
    folder = f"{run}/staged-{uuid.uuid4().hex}" if run else f"{work_dir(spark, 'staging')}/inputs"
    buckets = stage_landed(spark, landing, folder, fmt)
    if run:
        _mark(spark, f"{run}/inputs", f"{buckets} {folder}")
    return read_staged(spark, folder, buckets)


def _mark(spark: SparkSession, path: str, note: str) -> None:
    spark.createDataFrame([(note,)], "note string").coalesce(1).write.mode("overwrite").text(path)


def _content(table: DataFrame) -> str:
    """Columns, row count and an order-free checksum of a table."""
    n, checksum = table.select(F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()
    return f"{','.join(table.columns)} {n} {checksum}"


def refresh_report(spark: SparkSession, landing: str, gold: str, name: str,
                   fmt: str = "csv") -> DataFrame:
    """Rebuild report ``name`` from only its landed inputs and replace it in gold.

    Returns the report as stored in the gold zone. An unknown name raises
    before anything is read or written.
    """
    if name not in reports.REPORT_INPUTS:
        raise ValueError(f"unknown report {name!r}; known: {', '.join(reports.REPORT_NAMES)}")
    tables = read_zone(spark, landing, reports.REPORT_INPUTS[name], fmt)
    df = reports.compute_report(name, tables)
    path = write_zone_table(reports.in_presentation_order(name, df), gold, name, fmt, reports.is_bulk(name))
    return read_dataset(spark, path, name, fmt, schema=df.schema)


def full_refresh(spark: SparkSession, relational, documents, landing: str, gold: str,
                 database: str, fmt: str = "csv") -> DataFrame:
    """Ingestion, then the gold build; a failed ingestion raises before any gold write."""
    landed = ingest_to_landing(spark, relational, documents, landing, fmt)
    missing = set(GOLD_INPUTS) - {r.table_name for r in landed.select("table_name").collect()}
    if missing:
        raise RuntimeError(f"ingestion did not land {sorted(missing)}")
    return build_gold(spark, landing, gold, database, fmt)


def ingest_orders_increment(spark: SparkSession, batch: DataFrame, landing: str, state: str,
                            key: str = "order_id") -> int | None:
    """Append the rows of ``batch`` whose ``key`` is above the stored high-water mark.

    The rows go to a partition named after the mark they were loaded above,
    written in overwrite mode. Rows that a run left there before it stopped
    without storing its mark are kept, unless the batch brings them again, so
    neither redoing that run nor going on with another batch loses or doubles
    any. The new mark is appended to the state log only after the rows are written. Returns the
    stored mark.
    """
    mark = high_water_mark(spark, state)
    fresh = batch if mark is None else batch.where(F.col(key) > F.lit(mark))
    top = fresh.agg(F.max(key)).first()[0]
    if top is None:
        return mark
    start = -1 if mark is None else mark
    if path_exists(spark, landing):
        left = spark.read.schema(T.StructType([*fresh.schema.fields, T.StructField("loaded_above", T.LongType())])).parquet(landing).where(
            F.col("loaded_above") == start).drop("loaded_above")
        fresh = warehouse.stage_rows(spark, fresh.unionByName(left.join(fresh.select(key), key, "left_anti")), "increment")
        top = fresh.agg(F.max(key)).first()[0]
    (fresh.withColumn("loaded_above", F.lit(start).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("loaded_above").parquet(landing))
    spark.createDataFrame([(int(top), str(uuid.uuid4()))], "mark bigint, run string") \
        .write.mode("append").json(state)
    return int(top)


def high_water_mark(spark: SparkSession, state: str) -> int | None:
    if not path_exists(spark, state):
        return None
    return spark.read.schema("mark bigint, run string").json(state).agg(F.max("mark")).first()[0]


def read_landed_orders(spark: SparkSession, landing: str) -> DataFrame:
    return schemas.conform(spark.read.parquet(landing), schemas.ORDERS)


def export_full_orders_by_month(spark: SparkSession, tables, out: str) -> DataFrame:
    """Write ``full_orders`` partitioned by order month (``YYYY-MM``), replacing the
    previous export whole, and return the export as read back. Large months are
    split over several tasks and files."""
    wide = reports.compute_report("full_orders", tables)
    dated = wide.select(month_text("order_date").alias("order_month"), *wide.columns)
    write_dataset(dated.hint("rebalance", "order_month"), out, partition_by=["order_month"])
    back = spark.read.schema(dated.schema).parquet(out)
    return back.select(*dated.columns)


def daily_completed_revenue(orders: DataFrame, order_items: DataFrame,
                            first_day: dt.date | None = None,
                            last_day: dt.date | None = None) -> DataFrame:
    """Completed revenue and distinct orders per calendar day, optionally in a range."""
    done = orders.where(status_is(COMPLETE))
    day = calendar_day("order_date")
    if first_day is not None:
        done = done.where(day >= F.lit(first_day))
    if last_day is not None:
        done = done.where(day <= F.lit(last_day))
    lines = order_lines(done.select("order_id", "order_date"),
                        order_items.select("order_item_order_id", "order_item_subtotal"))
    return (lines.where(F.col("order_date").isNotNull())
            .groupBy(day.alias("order_day"))
            .agg(sum_or_zero("order_item_subtotal").alias("revenue"),
                 F.count_distinct("order_id").alias("n_orders")))


def backfill_daily_revenue(spark: SparkSession, orders: DataFrame, order_items: DataFrame,
                           table: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Recompute ``[first_day, last_day]`` and replace only those day partitions.

    ``table`` is a catalog table partitioned by ``order_day`` (created on the
    first run). Partitions in range are overwritten dynamically, days in range
    that no longer have revenue are dropped, and days outside the range are
    not touched. Returns the range as stored.
    """
    fresh = daily_completed_revenue(orders, order_items, first_day, last_day)
    staged = warehouse.stage_rows(spark, fresh.select("revenue", "n_orders", "order_day"), "daily_revenue")
    if not spark.catalog.tableExists(table):
        staged.write.partitionBy("order_day").format("parquet").saveAsTable(table)
    else:
        kept = {r.order_day for r in staged.select("order_day").collect()}
        stored = {r.order_day for r in spark.table(table).select("order_day")
                  .where(F.col("order_day").between(first_day, last_day)).distinct().collect()}
        for day in sorted(stored - kept):
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (order_day = DATE'{day}')")
        staged.write.option("partitionOverwriteMode", "dynamic").insertInto(table, overwrite=True)
    stored = spark.table(table)
    return stored.where(F.col("order_day").between(first_day, last_day)) \
        .select("order_day", "revenue", "n_orders")


def restate_daily_revenue(spark: SparkSession, published: str, orders: DataFrame,
                          order_items: DataFrame) -> DataFrame:
    """Correct the published daily revenue to that of ``orders``; report every day that moved.

    ``published`` is a Parquet dataset partitioned by ``order_day`` as written by
    ``publish_daily_revenue``. Only the days that differ are replaced; a day
    without revenue left is kept as 0.00, so a rerun finds nothing to change.
    Returns order_day, revenue_before, revenue_after, difference.
    """
    after = daily_completed_revenue(orders, order_items).select("order_day", F.col("revenue").alias("_after"))
    before = _published_revenue(spark, published).withColumnRenamed("revenue", "_before")
    zero = F.lit(0).cast("decimal(28,2)")
    both = before.join(after, "order_day", "full_outer").select(
        "order_day", F.coalesce("_before", zero).cast("decimal(28,2)").alias("revenue_before"),
        F.coalesce("_after", zero).cast("decimal(28,2)").alias("revenue_after"))
    moved = warehouse.stage_rows(spark, both.where("revenue_before <> revenue_after").withColumn(
        "difference", (F.col("revenue_after") - F.col("revenue_before")).cast("decimal(28,2)")), "moved_days")
    _write_days(moved.select("order_day", F.col("revenue_after").alias("revenue")), published)
    return moved


def publish_daily_revenue(orders: DataFrame, order_items: DataFrame, published: str) -> None:
    """Write completed revenue per day to the Parquet dataset ``published``, a partition for each day."""
    _write_days(daily_completed_revenue(orders, order_items).select(
        "order_day", F.col("revenue").cast("decimal(28,2)").alias("revenue")), published)


def _write_days(days: DataFrame, published: str) -> None:
    (days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_day").parquet(published))


def _published_revenue(spark: SparkSession, published: str) -> DataFrame:
    return spark.read.schema("revenue decimal(28,2), order_day date").parquet(published)


RESTATED_REVENUE_SQL = f"""
WITH now AS ({APPLY_ORDER_UPDATES_SQL}),
b AS (SELECT CAST(order_date AS DATE) AS d, coalesce(sum(order_item_subtotal), 0) AS r
      FROM retail_orders JOIN order_items ON order_id = order_item_order_id
      WHERE order_status = 'COMPLETE' AND order_date IS NOT NULL GROUP BY 1),
a AS (SELECT CAST(order_date AS DATE) AS d, coalesce(sum(order_item_subtotal), 0) AS r
      FROM now JOIN order_items ON order_id = order_item_order_id
      WHERE order_status = 'COMPLETE' AND order_date IS NOT NULL GROUP BY 1)
SELECT coalesce(a.d, b.d) AS order_day, coalesce(b.r, 0) AS revenue_before, coalesce(a.r, 0) AS revenue_after,
       coalesce(a.r, 0) - coalesce(b.r, 0) AS difference
FROM a FULL OUTER JOIN b ON a.d = b.d WHERE coalesce(a.r, 0) <> coalesce(b.r, 0)
"""
