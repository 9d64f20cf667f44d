"""Publishing tables to the warehouse: the Spark catalog (a database of
tables), which on a cluster is backed by the shared metastore and storage.

A table is replaced by pointer: the new rows are written in full to a folder of
their own beside the table's, and then one change in the catalog makes the table
show that folder. A job that stops before the change leaves the old rows as they
were, and no reader ever finds an empty or half-filled table. Old folders stay for
queries that still read them; expire them by the storage's own rule.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storeline.session import work_dir
from storeline.sinks.files import flatten_for_text
from storeline.sources.files import read_csv_positional


def conform_for_warehouse(df: DataFrame) -> DataFrame:
    """Nested columns become JSON text and untyped columns strings; the rest is kept."""
    return flatten_for_text(df)


def qualified(database: str, name: str) -> str:
    return f"`{database}`.`{name}`"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def stage_rows(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` in full to a fresh staging folder and return the staged copy."""
    path = f"{work_dir(spark, 'staging')}/{label}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _new_folder(spark: SparkSession, database: str, name: str) -> str:
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _point_to(spark: SparkSession, database: str, name: str, folder: str, schema: T.StructType) -> None:
    """Let ``database.name`` show the Parquet files in ``folder``.

    While the columns stay the same this is one catalog change. Other columns
    need another table, which takes over the name.
    """
    target = qualified(database, name)
    columns = [(f.name, f.dataType) for f in schema.fields]
    if not spark.catalog.tableExists(f"{database}.{name}"):
        spark.catalog.createTable(f"{database}.{name}", path=folder, source="parquet", schema=schema)
    elif _is_plain_parquet(spark, target) and [(f.name, f.dataType) for f in spark.table(target).schema.fields] == columns:
        spark.sql(f"ALTER TABLE {target} SET LOCATION '{folder}'")
    else:
        successor = f"{name}_{uuid.uuid4().hex}"
        spark.catalog.createTable(f"{database}.{successor}", path=folder, source="parquet", schema=schema)
        spark.sql(f"DROP TABLE {target}")
        spark.sql(f"ALTER TABLE {qualified(database, successor)} RENAME TO {target}")


def _is_plain_parquet(spark: SparkSession, target: str) -> bool:
    """Whether a table is Parquet without partitions or buckets, so that its files are all there is to it."""
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {target}").collect()}
    return about.get("Provider", "").lower() == "parquet" and "# Partition Information" not in about and "Num Buckets" not in about


def replace_table(spark: SparkSession, df: DataFrame, database: str, name: str) -> str:
    """Create or replace ``database.name`` with ``df``'s rows and columns."""
    ensure_database(spark, database)
    folder = _new_folder(spark, database, name)
    rows = conform_for_warehouse(df)
    rows.write.parquet(folder)
    _point_to(spark, database, name, folder, rows.schema)
    return qualified(database, name)


def publish_with_connector(spark: SparkSession, tables: Mapping[str, DataFrame], dataset: str, fmt: str,
                           options: Mapping[str, str] | None = None, *, name_option: str = "path",
                           prefix: str = "") -> DataFrame:
    """Replace ``<dataset>.<name>`` at an outside destination for each table.

    ``fmt`` and ``options`` go to Spark's writer as they are. ``name_option`` is
    the option in which the connector expects the table's name (``table`` for
    BigQuery, ``dbtable`` for JDBC); for file formats ``prefix`` is the folder.
    Each write has ended, or raised its error, before the next begins. Returns
    (table_name, n_rows, n_columns) as read back from the destination.
    """
    rows = []
    for name, df in tables.items():
        target = {**(options or {}), name_option: f"{prefix}{dataset}.{name}"}
        conform_for_warehouse(df).write.format(fmt).mode("overwrite").options(**target).save()
        stored = spark.read.format(fmt).options(**target).load()
        rows.append((f"{dataset}.{name}", stored.count(), len(stored.columns)))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_columns int")


def load_report(spark: SparkSession, database: str, names) -> DataFrame:
    """(table_name, n_rows, n_columns) for each named table, read from the warehouse."""
    rows = []
    for name in names:
        table = spark.table(qualified(database, name))
        rows.append((name, table.count(), len(table.columns)))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_columns int")


def load_csv_into_table(spark: SparkSession, uri: str, database: str, name: str) -> DataFrame:
    """Replace the rows of an existing table from CSV, fields matched by position.

    The table's own schema types the fields and the header line is skipped.
    Every row is parsed and written before the table changes; a value that does
    not convert, or a missing table, raises and leaves the table as it was. Rows of a
    partitioned table, or one that isn't Parquet, are copied into it at the end.
    """
    target = qualified(database, name)
    schema: T.StructType = spark.table(target).schema
    parsed = read_csv_positional(spark, uri, schema)
    if _is_plain_parquet(spark, target):
        folder = _new_folder(spark, database, name)
        parsed.write.parquet(folder)
        _point_to(spark, database, name, folder, schema)
    else:
        stage_rows(spark, parsed, name).write.insertInto(target, overwrite=True)
    return spark.table(target)


def load_zone_into_tables(spark: SparkSession, zone: str, database: str) -> DataFrame:
    """Load every dataset under ``zone`` into the existing table of the same name.

    Returns (table_name, n_rows) per dataset. A dataset without a table is an
    error for that name, raised after the other loads have finished.
    """
    from storeline.sources.zones import list_datasets

    rows, missing = [], []
    for name, path in list_datasets(spark, zone).items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            missing.append(name)
            continue
        rows.append((name, load_csv_into_table(spark, path, database, name).count()))
    if missing:
        raise LookupError(f"no warehouse table for {missing} in {database}")
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")
