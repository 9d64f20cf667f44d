"""Landing and gold zones: folders holding one dataset per table.

A dataset is a direct child of the zone, either a single file (with or
without an extension) or a folder of part files; its table name is the last
path segment. Entries starting with ``_`` or ``.`` are bookkeeping (commit
markers, staging) and are skipped. A zone is a folder, so ``landing/shop``
never picks up a sibling such as ``landing/shop2``.

A set of tables can be replaced at once. Its datasets are written to a folder of
their own under ``_snapshots``, which no reader looks into, and then one manifest
under ``_manifests`` names the place of every dataset. Readers follow the newest
manifest, so they see all the new tables or none. A manifest takes over the places
of datasets that it doesn't replace. Old snapshots stay for jobs that still read
them; expire them by the storage's own rule.

Listing uses the Hadoop FileSystem API, so the same code reads local
folders, HDFS and object stores.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storeline import schemas
from storeline.sources.files import EXACT, read_csv_table


def _fs_and_path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _fs_and_path(spark, uri)
    return bool(fs.exists(path))


def _children(spark: SparkSession, folder: str) -> dict[str, str]:
    """Name -> path of everything in a folder; nothing if there is no such folder."""
    fs, path = _fs_and_path(spark, folder)
    if not fs.exists(path):
        return {}
    found = (status.getPath() for status in fs.listStatus(path))
    return {entry.getName(): entry.toString() for entry in found}


def _manifest(spark: SparkSession, zone: str) -> tuple[int, dict[str, str]]:
    """Number of the newest manifest (0 without one) and dataset name -> path within the zone."""
    written = {int(n): path for n, path in _children(spark, f"{zone}/_manifests").items() if n.isdigit()}
    if not written:
        return 0, {}
    newest = max(written)
    return newest, json.loads(spark.read.text(written[newest], wholetext=True).first()[0])


def snapshot_folder(zone: str) -> str:
    """A new folder for datasets that readers of the zone don't see yet."""
    return f"{zone.rstrip('/')}/_snapshots/{uuid.uuid4().hex}"


def make_current(spark: SparkSession, zone: str, datasets: Mapping[str, str]) -> None:
    """Show datasets (name -> path within the zone) to readers, all at once.

    If another manifest was written meanwhile this fails, and that one stands.
    """
    zone = zone.rstrip("/")
    number, current = _manifest(spark, zone)
    places = {name: path.removeprefix(f"{zone}/") for name, path in datasets.items()}
    fs, draft = _fs_and_path(spark, f"{zone}/_manifests/.{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(json.dumps({**current, **places}).encode())
    out.close()
    _, final = _fs_and_path(spark, f"{zone}/_manifests/{number + 1:012d}")
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another job has changed {zone} at the same time")


def has_manifest(spark: SparkSession, zone: str) -> bool:
    return path_exists(spark, f"{zone.rstrip('/')}/_manifests")


def list_datasets(spark: SparkSession, zone: str) -> dict[str, str]:
    """Table name -> dataset path for every dataset of ``zone``: those of its newest
    manifest, and visible direct children that no manifest names."""
    zone = zone.rstrip("/")
    if not path_exists(spark, zone):
        raise FileNotFoundError(f"zone {zone} does not exist")
    found = {name: path for name, path in _children(spark, zone).items() if not name.startswith(("_", "."))}
    found |= {name: f"{zone}/{place}" for name, place in _manifest(spark, zone)[1].items()}
    return dict(sorted(found.items()))


def landed_schema(schema: T.StructType) -> T.StructType:
    """The schema a table has once landed as text: nested columns become JSON strings."""
    return T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(
            f.dataType, (T.StructType, T.ArrayType, T.MapType)) else f.dataType, True)
        for f in schema.fields])


def read_dataset(spark: SparkSession, path: str, name: str, fmt: str = "csv",
                 schema: T.StructType | None = None, null_tokens=EXACT) -> DataFrame:
    """Read one zone dataset; known shop tables get their declared (landed) schema."""
    if fmt == "csv":
        declared = schema or schemas.TABLES.get(name)
        return read_csv_table(spark, path, landed_schema(declared) if declared else None,
                              null_tokens=null_tokens)
    df = spark.read.format(fmt).load(path)
    declared = schema or schemas.TABLES.get(name)
    return schemas.conform(df, declared) if declared else df


def read_zone(spark: SparkSession, zone: str, names: Iterable[str] | None = None,
              fmt: str = "csv") -> dict[str, DataFrame]:
    """Read the named datasets of a zone (all of them when ``names`` is None).

    A requested name that is missing raises before anything is read.
    """
    available = list_datasets(spark, zone)
    wanted = list(available) if names is None else list(names)
    missing = [n for n in wanted if n not in available]
    if missing:
        raise KeyError(f"zone {zone} lacks {missing}")
    return {n: read_dataset(spark, available[n], n, fmt) for n in wanted}


def scan_zone(spark: SparkSession, zone: str, fmt: str = "csv") -> DataFrame:
    """(table_name, n_rows) for every dataset of a zone, repeated rows counted."""
    rows = [(name, df.count()) for name, df in read_zone(spark, zone, fmt=fmt).items()]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")
