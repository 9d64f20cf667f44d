"""Reading CSV tables, landing zones and whole text objects.

CSV text is read as strings by header name and then typed by name against a
declared schema, so column order in the file does not matter and every cast
is checked: a value that does not parse, or an integer with a non-zero
fraction (``3.5``; ``3.0`` is accepted), fails the read instead of turning
into a null. Null tokens are a parameter: the exact mode (only an empty
unquoted field is null) reads this package's own CSV back unchanged, and
``PANDAS_NULL_TOKENS`` reads files written by pandas-style tools.

A quoted field may hold line feeds, so a CSV file can't be cut at just any line and
one task must read it whole. Most large files hold no such field. A quick scan of the
lines finds out, and then a large file is read by many tasks.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline.functions.columns import null_tokens_to_null
from storeline.sinks.files import TIMESTAMP_TEXT

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field is null and a quoted one (``""``) an empty string:
    # the reader maps unquoted empties to ``nullValue``, and a value equal to
    # ``nullValue`` becomes null, so ``nullValue`` must be a string no field holds.
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "inferSchema": "false",
}

EXACT = ()

#: Files of at least this size are scanned for quoted line feeds; smaller ones are one task's work anyhow.
LARGE_FILE = 128 << 20


def _finer_than(text: Column, scale: int) -> Column:
    """Whether a number has a non-zero digit beyond ``scale`` decimal places, which a cast would round away."""
    long_enough = F.instr(text, ".").between(1, F.length(text) - scale - 1)  # spares most texts the pattern
    return long_enough & text.rlike(rf"^\s*[+-]?\d*\.\d{{{scale}}}\d*[1-9]\d*\s*$")


def _without_zero_fraction(text: Column) -> Column:
    """``3`` and ``3.0`` as ``3``; null for text with any other fraction."""
    trimmed = F.rtrim(text, F.lit("0"))
    return F.when(F.instr(text, ".") == 0, text).when(trimmed.endswith("."), F.left(trimmed, F.length(trimmed) - 1))


def _checked_cast(text: Column, name: str, dtype: T.DataType) -> Column:
    """Cast text to ``dtype``; raise on a non-null value that does not convert.

    A failed cast costs far more than one that succeeds, so common spellings of whole
    numbers are cast directly and only the others by way of a decimal.
    """
    fail = F.raise_error(F.concat(F.lit(f"bad value for {name} ({dtype.simpleString()}): "), text))
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        as_dec = text.try_cast(T.DecimalType(38, 10))
        whole = (as_dec == F.floor(as_dec)) & ~_finer_than(text, 0)
        value = F.coalesce(_without_zero_fraction(text).try_cast(dtype), F.when(whole, as_dec.try_cast(dtype)))
    elif isinstance(dtype, T.BooleanType):
        value = F.when(F.lower(text).isin("true", "false"), F.lower(text) == "true")
    elif isinstance(dtype, T.DecimalType):
        value = F.when(~_finer_than(text, dtype.scale), text.try_cast(dtype))
    else:
        value = text.try_cast(dtype)
    return F.when(text.isNotNull(), F.coalesce(value, fail.cast(dtype)))


def type_text_columns(df: DataFrame, schema: T.StructType,
                      null_tokens: Sequence[str] = EXACT) -> DataFrame:
    """Select ``schema``'s columns by (case-insensitive) name from all-string
    ``df``, turning null tokens into nulls and casting with checks."""
    present = {c.lower(): c for c in df.columns}
    texts = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            raise ValueError(f"column {field.name!r} is missing; header has {df.columns}")
        text = F.col(f"`{source}`")
        if null_tokens:
            text = null_tokens_to_null(text, tuple(null_tokens))
        texts.append(text.alias(field.name))
    # A step of its own, so that the tokens are looked up once for each value.
    return df.select(*texts).select(*[_checked_cast(F.col(f"`{f.name}`"), f.name, f.dataType).alias(f.name)
                                      for f in schema.fields])


def lines_are_records(spark: SparkSession, path: str) -> bool:
    """Whether every CSV record is on a line of its own.

    A record that goes on in the next line leaves a quote open, so its first line
    has an odd number of quotes. Lone carriage returns and lines of nothing but
    white space are also left to the reader of whole files.
    """
    line = F.col("value")
    n_quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    odd = (n_quotes % 2 == 1) | line.rlike(r"\r(?!\z)") | line.rlike(r"\A[\x00-\x20]+\z") & (line != "\r")
    return spark.read.option("lineSep", "\n").text(path).where(odd).isEmpty()


def _multiline(spark: SparkSession, path: str, large_file: int) -> str:
    largest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0
    return "false" if largest >= large_file and lines_are_records(spark, path) else "true"


def read_csv_text(spark: SparkSession, path: str, large_file: int = LARGE_FILE) -> DataFrame:
    """All columns as strings, named by the header."""
    opts = dict(CSV_READ_OPTIONS, multiLine=_multiline(spark, path, large_file))
    return spark.read.options(**opts).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   null_tokens: Sequence[str] = EXACT, large_file: int = LARGE_FILE) -> DataFrame:
    """Read a CSV dataset (a file or a folder of part files) under ``schema``.

    Without a schema the columns stay text. Timestamps are read from
    ``yyyy-MM-dd HH:mm:ss[.ffffff]`` or ISO text.
    """
    text = read_csv_text(spark, path, large_file)
    if schema is None:
        if null_tokens:
            return text.select(*[null_tokens_to_null(F.col(f"`{c}`"), tuple(null_tokens)).alias(c)
                                 for c in text.columns])
        return text
    return type_text_columns(text, schema, null_tokens)


def read_csv_positional(spark: SparkSession, path: str, schema: T.StructType,
                        large_file: int = LARGE_FILE) -> DataFrame:
    """Read CSV mapping fields to ``schema`` by position, skipping the header line.

    Parsing is strict: a field that does not convert fails the read.
    """
    opts = dict(CSV_READ_OPTIONS, multiLine=_multiline(spark, path, large_file),
                enforceSchema="true", timestampNTZFormat=TIMESTAMP_TEXT)
    return spark.read.options(**opts).schema(schema).csv(path)


def _is_data(path: str, root: str) -> bool:
    """Whether no name below ``root`` marks the entry as hidden or as bookkeeping."""
    return not any(name.startswith(("_", ".")) for name in path[len(root):].strip("/").split("/"))


def _list_folders(deep: bool) -> Callable:
    """For tasks: replace each folder among the rows by its entries, or by all files below it if ``deep``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                found = [(row["path"], False)]
                if row["is_folder"]:
                    files, folder = FileSystem.from_uri(row["root"])
                    entries = files.get_file_info(FileSelector(row["path"] or folder, recursive=deep))
                    found = [(e.path, e.type == FileType.Directory) for e in entries if _is_data(e.path, folder)]
                for some in itertools.batched(((row["root"], *e) for e in found if not (deep and e[1])), 10_000):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], ["root", "path", "is_folder"])
    return run


def _read_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for some in itertools.batched(b.to_pylist(), 100):
            contents = []
            for row in some:
                with FileSystem.from_uri(row["root"])[0].open_input_stream(row["path"], compression=None) as file:
                    contents.append(file.read())
            names = [row["path"].rsplit("/", 1)[-1] for row in some]
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(contents, pa.binary())], ["object_name", "content"])


def read_text_objects(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """One row per text object stored in a folder or the folders below it:
    ``object_name`` (file name) and ``content``, the whole object as one string.

    There may be many millions of objects, so tasks list the folders, one each,
    and read the objects; the driver holds no list of them. ``pattern`` (``*`` and
    ``?``) selects objects by name. Names that start with ``_`` or ``.`` are skipped.
    """
    entry = "root string, path string, is_folder boolean"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    top = spark.range(1).select(F.lit(path).alias("root"), F.lit("").alias("path"), F.lit(True).alias("is_folder"))
    objects = (top.mapInArrow(_list_folders(deep=False), entry).repartition(tasks)
               .mapInArrow(_list_folders(deep=True), entry))
    if pattern:
        like = re.escape(pattern).replace(r"\*", ".*").replace(r"\?", ".")
        objects = objects.where(F.regexp_extract("path", "[^/]*$", 0).rlike(rf"\A(?s:{like})\z"))
    return (objects.repartition(tasks).mapInArrow(_read_whole, "object_name string, content binary")
            .select("object_name", F.col("content").cast("string").alias("content")))
