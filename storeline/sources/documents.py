"""Document sources: collections of JSON documents, one row per document.

Columns are the union of the documents' top-level fields; a field missing
from a document is null, and nothing is flattened. An object id exported as
``{"$oid": "..."}`` becomes its hex string.

``JsonCollections`` reads exported collections (JSON Lines, one folder or
file per collection). ``MongoCollections`` reads a live database through the
MongoDB Spark connector when it is on the classpath. Connectors infer a
schema from a sample of documents, so pass ``schemas`` to get every field of
every document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def unwrap_object_ids(df: DataFrame) -> DataFrame:
    """Top-level ``{"$oid": ...}`` structs become plain strings."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StructType) and [x.name for x in f.dataType.fields] == ["$oid"]:
            c = c.getField("$oid")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _export_schema(schema: T.StructType) -> T.StructType:
    """The schema of an export in which ``_id`` is an ``{"$oid": ...}`` object."""
    fields = []
    for f in schema.fields:
        if f.name == "_id" and isinstance(f.dataType, T.StringType):
            fields.append(T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType())])))
        else:
            fields.append(f)
    return T.StructType(fields)


class JsonCollections:
    """Exported collections under ``root``: ``<root>/<collection>`` each."""

    def __init__(self, spark: SparkSession, root: str,
                 schemas: Mapping[str, T.StructType] | None = None, oid_ids: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas or {})
        self.oid_ids = oid_ids

    def list_collections(self) -> list[str]:
        from storeline.sources.zones import list_datasets
        return sorted(list_datasets(self.spark, self.root))

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        schema = self.schemas.get(name)
        if schema is not None:
            reader = reader.schema(_export_schema(schema) if self.oid_ids else schema)
        return unwrap_object_ids(reader.json(f"{self.root}/{name}"))


    def field_counts(self, name: str) -> DataFrame:
        """field_name, n_documents, n_present for every top-level field, however rare.

        Fields are taken from each document's own text, so no schema is needed.
        """
        documents = self.spark.read.text(f"{self.root}/{name}").where(F.trim("value") != "")
        total = documents.select(F.count(F.lit(1))).scalar()
        fields = documents.select(F.explode(F.array_distinct(F.json_object_keys("value"))).alias("field_name"))
        return fields.groupBy("field_name").agg(F.count(F.lit(1)).alias("n_present")).select(
            "field_name", total.alias("n_documents"), "n_present")


def scan_document_database(database: JsonCollections) -> DataFrame:
    """collection_name, field_name, n_documents, n_present over all collections found in the database."""
    found = [database.field_counts(name).select(F.lit(name).alias("collection_name"), "*")
             for name in database.list_collections()]
    if not found:
        return database.spark.createDataFrame(
            [], "collection_name string, field_name string, n_documents bigint, n_present bigint")
    return reduce(DataFrame.unionByName, found)


class MongoCollections:
    """Collections of a MongoDB database through the MongoDB Spark connector.

    Without ``collections`` they are listed through the connector's catalog.
    """

    CATALOG = "storeline_documents"

    def __init__(self, spark: SparkSession, uri: str, database: str,
                 collections: Sequence[str] | None = None, schemas: Mapping[str, T.StructType] | None = None):
        self.spark = spark
        self.uri = uri
        self.database = database
        self.collections = None if collections is None else list(collections)
        self.schemas = dict(schemas or {})

    def list_collections(self) -> list[str]:
        if self.collections is not None:
            return sorted(self.collections)
        catalog = f"spark.sql.catalog.{self.CATALOG}"
        self.spark.conf.set(catalog, "com.mongodb.spark.sql.connector.MongoCatalog")
        self.spark.conf.set(f"{catalog}.connection.uri", self.uri)
        tables = self.spark.sql(f"SHOW TABLES IN `{self.CATALOG}`.`{self.database}`")
        return sorted(r["tableName"] for r in tables.collect())

    def read(self, name: str) -> DataFrame:
        reader = (self.spark.read.format("mongodb").option("connection.uri", self.uri)
                  .option("database", self.database).option("collection", name))
        if name in self.schemas:
            reader = reader.schema(self.schemas[name])
        return unwrap_object_ids(reader.load())
