"""Relational sources: a database whose base tables are snapshotted whole.

``JdbcDatabase`` reads over JDBC (MySQL, PostgreSQL, Derby, ...). A table is
read in parallel slices of its key: the column that the caller names, or the one
that leads the primary key in the database's own catalog. Numbers and times are cut
evenly between their smallest and largest value; text is cut where the rows are, at
values that the database picks in its own order. Rows with a null or out-of-range key
are still read, since the first and last slices are open. ``CatalogDatabase`` reads a
database of the Spark catalog, for tables already registered there.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Per JDBC product: SQL listing the base tables (not views) of one schema.
BASE_TABLE_QUERIES = {
    "mysql": ("SELECT table_name AS name FROM information_schema.tables "
              "WHERE table_schema = '{schema}' AND table_type = 'BASE TABLE'"),
    "postgresql": ("SELECT table_name AS name FROM information_schema.tables "
                   "WHERE table_schema = '{schema}' AND table_type = 'BASE TABLE'"),
    "derby": ("SELECT t.TABLENAME AS name FROM SYS.SYSTABLES t JOIN SYS.SYSSCHEMAS s "
              "ON t.SCHEMAID = s.SCHEMAID WHERE s.SCHEMANAME = '{schema}' AND t.TABLETYPE = 'T'"),
}

# Per JDBC product: SQL naming the first column of one table's primary key.
PRIMARY_KEY_QUERIES = {
    "mysql": ("SELECT column_name AS name FROM information_schema.key_column_usage "
              "WHERE table_schema = '{schema}' AND table_name = '{table}' "
              "AND constraint_name = 'PRIMARY' AND ordinal_position = 1"),
    "postgresql": ("SELECT k.column_name AS name FROM information_schema.table_constraints c "
                   "JOIN information_schema.key_column_usage k ON k.constraint_name = c.constraint_name "
                   "AND k.table_schema = c.table_schema AND k.table_name = c.table_name "
                   "WHERE c.table_schema = '{schema}' AND c.table_name = '{table}' "
                   "AND c.constraint_type = 'PRIMARY KEY' AND k.ordinal_position = 1"),
}


def text_slices(column: str, starts: Sequence[str], backslash_escapes: bool = False) -> list[str]:
    """Conditions that put every row, null keys included, into exactly one slice.

    ``starts`` are the first keys of the slices after the first, in the
    database's order; ``column`` is quoted.
    """
    literals = []
    for start in dict.fromkeys(starts):
        text = start.replace("\\", "\\\\") if backslash_escapes else start
        literals.append("'" + text.replace("'", "''") + "'")
    if not literals:
        return ["1 = 1"]
    middle = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(literals, literals[1:])]
    return [f"{column} < {literals[0]} OR {column} IS NULL", *middle, f"{column} >= {literals[-1]}"]


def _quote_ident(name: str, quote: str) -> str:
    return quote + name.replace(quote, quote * 2) + quote


class JdbcDatabase:
    """Base tables of one schema of a JDBC database.

    ``partition_columns`` names, per table, the column to slice reads on, where it
    isn't the primary key; ``num_partitions`` bounds the parallel connections per
    table. A table without either is read by one task.
    """

    def __init__(self, spark: SparkSession, url: str, schema: str,
                 properties: Mapping[str, str] | None = None,
                 partition_columns: Mapping[str, str] | None = None,
                 num_partitions: int = 8, fetch_size: int = 10_000):
        self.spark = spark
        self.url = url
        self.schema = schema
        self.properties = dict(properties or {})
        self.partition_columns = dict(partition_columns or {})
        self.num_partitions = num_partitions
        self.fetch_size = fetch_size
        self.product = url.split(":")[1].lower()
        self.quote = "`" if self.product == "mysql" else '"'
        self._names: dict[str, str] = {}

    def _reader(self):
        return (self.spark.read.format("jdbc").option("url", self.url)
                .option("fetchsize", str(self.fetch_size))
                .option("preferTimestampNTZ", "true")
                .options(**self.properties))

    def list_tables(self) -> list[str]:
        """Names of the schema's base tables, lower-cased; views are left out."""
        template = BASE_TABLE_QUERIES.get(self.product)
        if template is None:
            raise ValueError(f"no table listing for JDBC product {self.product!r}")
        listing = self._reader().option("query", template.format(schema=self.schema)).load()
        actual = [r[0] for r in listing.collect()]
        self._names = {n.lower(): n for n in actual}
        return sorted(self._names)

    def _table_ref(self, name: str) -> str:
        if not self._names:
            self.list_tables()
        actual = self._names.get(name.lower(), name)
        return f"{_quote_ident(self.schema, self.quote)}.{_quote_ident(actual, self.quote)}"

    def _query(self, sql: str) -> list[tuple]:
        return [tuple(r) for r in self._reader().option("query", sql).load().collect()]

    def key_column(self, name: str) -> str | None:
        """The column to slice a table on, as the database spells it."""
        if name in self.partition_columns:
            return self.partition_columns[name]
        if self.product not in PRIMARY_KEY_QUERIES:
            return None
        sql = PRIMARY_KEY_QUERIES[self.product].format(schema=self.schema, table=self._names.get(name.lower(), name))
        return next((r[0] for r in self._query(sql)), None)

    def slices(self, name: str) -> dict[str, str] | list[str]:
        """How to read a table in parallel: reader options for an even cut, or a condition for each slice."""
        ref, column = self._table_ref(name), self.key_column(name)
        if column is None:
            return {}
        q = _quote_ident(column, self.quote)
        [(lo, hi)] = self._query(f"SELECT MIN({q}) AS lo, MAX({q}) AS hi FROM {ref}")
        if lo is None or lo == hi:
            return {}
        if isinstance(lo, str):
            starts = self._query(f"SELECT part, MIN(k) AS k FROM (SELECT {q} AS k, NTILE({self.num_partitions}) OVER (ORDER BY {q}) "
                                 f"AS part FROM {ref} WHERE {q} IS NOT NULL) s GROUP BY part")
            return text_slices(q, [k for _, k in sorted(starts)][1:], self.product == "mysql")
        return {"partitionColumn": column, "lowerBound": str(lo), "upperBound": str(hi),
                "numPartitions": str(self.num_partitions)}

    def read(self, name: str) -> DataFrame:
        ref, slices = self._table_ref(name), self.slices(name)
        if isinstance(slices, list):
            df = self._reader().jdbc(self.url, ref, predicates=slices, properties=self.properties)
        else:
            df = self._reader().option("dbtable", ref).options(**slices).load()
        return df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in df.columns])


class CatalogDatabase:
    """Base tables of a Spark catalog database (views are left out)."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def list_tables(self) -> list[str]:
        tables = self.spark.catalog.listTables(self.database)
        return sorted(t.name for t in tables if t.tableType != "VIEW" and not t.isTemporary)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"`{self.database}`.`{name}`")
