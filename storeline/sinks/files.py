"""Writing tables and zones to files.

A zone is a folder with one dataset per table, ``<zone>/<name>``. Each
dataset is a folder of part files written in parallel by the executors, so a
write never funnels through one task. CSV is the landing format of the shop
(text that any tool can read); Parquet keeps types and splits for scans.

CSV is written so that it reads back exactly: quotes are doubled inside
quoted fields, surrounding spaces are kept, a null is an empty field and an
empty string is ``""``, and timestamps keep their microseconds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIMESTAMP_TEXT,
    "timestampFormat": TIMESTAMP_TEXT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def dataset_path(zone: str, name: str) -> str:
    if not name or name.startswith(("_", ".")) or "/" in name:
        raise ValueError(f"bad dataset name {name!r}")
    return f"{zone.rstrip('/')}/{name}"


def flatten_for_text(df: DataFrame) -> DataFrame:
    """Nested columns (struct, array, map) become JSON text; columns of no type
    (an all-null column without a schema) become string. Other columns are kept."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            c = F.to_json(c)
        elif isinstance(f.dataType, T.NullType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                  partition_by: Sequence[str] = (), options: Mapping[str, str] | None = None) -> None:
    """Write one dataset; CSV gets the exact round-trip options above."""
    if fmt == "csv":
        df = flatten_for_text(df)
        opts = {**CSV_WRITE_OPTIONS, **(options or {})}
    else:
        opts = dict(options or {})
    writer = df.write.mode(mode).format(fmt).options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_zone_table(df: DataFrame, zone: str, name: str, fmt: str = "csv", compress: bool = False) -> str:
    """Replace dataset ``name`` in ``zone``; other datasets there are left alone.

    With ``compress``, CSV goes into gzip files, which take a fraction of the text's space.
    """
    path = dataset_path(zone, name)
    write_dataset(df, path, fmt=fmt, mode="overwrite", options={"compression": "gzip"} if compress and fmt == "csv" else None)
    return path
