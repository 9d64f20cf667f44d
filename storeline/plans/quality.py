"""Data-quality jobs over the source tables: key and reference checks,
quarantine splits, de-duplication, status spellings, price and subtotal
checks, and a column profile.

Extracted tables can repeat rows (order lines extracted twice), carry null
or dangling keys and mixed spellings; these jobs measure that or separate
the usable rows from the rest, always keeping every input row accounted for.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline.functions.columns import KNOWN_STATUSES, canonical_status, parsed_rating, strip_space

# Primary key of each source table.
KEYS = (
    ("departments", "department_id"),
    ("categories", "category_id"),
    ("products", "product_id"),
    ("customers", "customer_id"),
    ("retail_orders", "order_id"),
    ("order_items", "order_item_id"),
    ("product_reviews", "_id"),
)

# (table, column) -> (referenced table, its key).
REFERENCES = (
    ("categories", "category_department_id", "departments", "department_id"),
    ("products", "product_category_id", "categories", "category_id"),
    ("retail_orders", "order_customer_id", "customers", "customer_id"),
    ("order_items", "order_item_order_id", "retail_orders", "order_id"),
    ("order_items", "order_item_product_id", "products", "product_id"),
    ("product_reviews", "product_id", "products", "product_id"),
    ("product_reviews", "customer_id", "customers", "customer_id"),
)

def _check_row(df: DataFrame, table: str, column: str, check: str, n: F.Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     F.lit(check).alias("check"), F.coalesce(n, F.lit(0)).cast("bigint").alias("n_rows"))


def validate_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null and repeated keys, null and dangling references: 28 rows, zeros included.

    Each table is scanned once for all its null counts; repeated keys and
    dangling references come from values counted per distinct value first, so
    a hot value (a product on a tenth of all lines) is one row in the join.
    """
    checked: dict[str, list[str]] = {}
    for table, key in KEYS:
        checked.setdefault(table, []).append(key)
    for table, column, _, _ in REFERENCES:
        checked.setdefault(table, []).append(column)
    parts: list[DataFrame] = []
    for table, columns in checked.items():
        nulls = tables[table].agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                               F.col(f"`{c}`").alias("n")) for c in columns]))
        parts.append(nulls.select(stacked.alias("s")).select(
            F.lit(table).alias("table_name"), "s.column_name", F.lit("null").alias("check"),
            F.col("s.n").cast("bigint").alias("n_rows")))
    for table, key in KEYS:
        per_key = (tables[table].where(F.col(key).isNotNull()).groupBy(key)
                   .agg(F.count(F.lit(1)).alias("c")))
        parts.append(_check_row(per_key.agg(F.sum(F.when(F.col("c") > 1, F.col("c"))).alias("n")),
                                table, key, "repeated", F.col("n")))
    for table, column, target, target_key in REFERENCES:
        values = (tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v"))
                  .agg(F.count(F.lit(1)).alias("c")))
        keys = tables[target].select(F.col(target_key).alias("_k")).where(F.col("_k").isNotNull())
        dangling = values.join(keys, F.col("_v") == F.col("_k"), "left_anti")
        parts.append(_check_row(dangling.agg(F.sum("c").alias("n")), table, column, "dangling",
                                F.col("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORDER_ITEM_COLUMNS = ("order_item_id", "order_item_order_id", "order_item_product_id",
                      "order_item_quantity", "order_item_subtotal", "order_item_product_price")


def dedupe_order_items(order_items: DataFrame) -> DataFrame:
    """One row per order_item_id (rows sharing an id are identical copies).

    ``dropDuplicates`` is an aggregate with a map-side phase, so copies are
    collapsed inside each task before anything is shuffled.
    """
    return order_items.dropDuplicates(["order_item_id"]).select(*ORDER_ITEM_COLUMNS)


def split_order_items(order_items: DataFrame, orders: DataFrame,
                      products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, quarantined lines with ``reason``) over the distinct lines.

    The first failing rule gives the reason: unknown_order, unknown_product,
    null_quantity, bad_quantity (0 or below), null_price, null_subtotal.
    """
    lines = dedupe_order_items(order_items)
    order_ids = orders.select(F.col("order_id").alias("_order")).where(F.col("_order").isNotNull()) \
        .distinct()
    product_ids = products.select(F.col("product_id").alias("_product")) \
        .where(F.col("_product").isNotNull()).distinct()
    flagged = (lines.join(order_ids, F.col("order_item_order_id") == F.col("_order"), "left")
               .join(product_ids, F.col("order_item_product_id") == F.col("_product"), "left"))
    reason = (F.when(F.col("_order").isNull(), "unknown_order")
              .when(F.col("_product").isNull(), "unknown_product")
              .when(F.col("order_item_quantity").isNull(), "null_quantity")
              .when(F.col("order_item_quantity") <= 0, "bad_quantity")
              .when(F.col("order_item_product_price").isNull(), "null_price")
              .when(F.col("order_item_subtotal").isNull(), "null_subtotal"))
    tagged = flagged.select(*ORDER_ITEM_COLUMNS, reason.alias("reason"))
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return clean, quarantined


def order_status_profile(orders: DataFrame) -> DataFrame:
    """Orders per raw status spelling, with its canonical form and whether it is known."""
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("n_orders"))
    canonical = canonical_status("order_status")
    return counts.select("order_status", "n_orders", canonical.alias("canonical"),
                         F.coalesce(canonical.isin(list(KNOWN_STATUSES)), F.lit(False))
                         .alias("known"))


def subtotal_mismatch_lines(order_items: DataFrame) -> DataFrame:
    lines = dedupe_order_items(order_items)
    expected = (F.col("order_item_quantity").cast("decimal(20,0)")
                * F.col("order_item_product_price")).cast("decimal(38,2)")
    complete = (F.col("order_item_quantity").isNotNull()
                & F.col("order_item_product_price").isNotNull()
                & F.col("order_item_subtotal").isNotNull())
    return (lines.where(complete)
            .select("order_item_id", "order_item_quantity", "order_item_product_price",
                    "order_item_subtotal", expected.alias("expected_subtotal"))
            .where(F.col("order_item_subtotal") != F.col("expected_subtotal"))
            .withColumn("difference", (F.col("order_item_subtotal") - F.col("expected_subtotal"))
                        .cast("decimal(38,2)")))


def catalog_price_drift(order_items: DataFrame, products: DataFrame) -> DataFrame:
    lines = dedupe_order_items(order_items).where(F.col("order_item_product_price").isNotNull())
    catalog = products.where(F.col("product_price").isNotNull()) \
        .select("product_id", F.col("product_price").alias("catalog_price"))
    # Lines are counted per (product, price) first: a hot product becomes one
    # row per distinct price before the catalog join.
    per_price = (lines.groupBy("order_item_product_id", "order_item_product_price")
                 .agg(F.count(F.lit(1)).alias("c")))
    joined = per_price.join(catalog, F.col("order_item_product_id") == F.col("product_id"), "inner")
    drift = (joined.groupBy("product_id", "catalog_price")
             .agg(F.sum("c").alias("n_lines"),
                  F.sum(F.when(F.col("order_item_product_price") != F.col("catalog_price"),
                               F.col("c")).otherwise(0)).alias("n_off"),
                  F.min("order_item_product_price").alias("min_price"),
                  F.max("order_item_product_price").alias("max_price")))
    return drift.where(F.col("n_off") > 0).select("product_id", "catalog_price", "n_lines",
                                                  "n_off", "min_price", "max_price")


def _scalar_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, nulls and exact distinct non-null values for every scalar column.

    Each table is unpivoted to (column, value-as-text) and grouped once, so
    every column's distinct count comes from one shuffle of partially
    aggregated values instead of one distinct aggregate per column.
    """
    parts = []
    for table, df in tables.items():
        cols = _scalar_columns(df)
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
            for c in cols])).alias("cell")).select("cell.column_name", "cell.value")
        per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
        parts.append(per_value.groupBy("column_name").agg(
            F.sum("c").alias("n_rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("c")).otherwise(0)).alias("n_null"),
            F.count("value").alias("n_distinct"))
            .select(F.lit(table).alias("table_name"), "column_name", "n_rows", "n_null",
                    "n_distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_reviews(product_reviews: DataFrame, products: DataFrame,
                  customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean reviews, failing reviews as ``_id, reason``).

    Reasons, first failing wins: no_product, no_customer, no_rating, no_body.
    """
    product_ids = products.select(F.col("product_id").alias("_p")).where(F.col("_p").isNotNull()) \
        .distinct()
    customer_ids = customers.select(F.col("customer_id").alias("_c")) \
        .where(F.col("_c").isNotNull()).distinct()
    flagged = (product_reviews
               .join(product_ids, F.col("product_id") == F.col("_p"), "left")
               .join(customer_ids, F.col("customer_id") == F.col("_c"), "left"))
    reason = (F.when(F.col("_p").isNull(), "no_product")
              .when(F.col("_c").isNull(), "no_customer")
              .when(parsed_rating("rating").isNull(), "no_rating")
              .when(F.col("body").isNull() | (strip_space("body") == ""), "no_body"))
    tagged = flagged.withColumn("reason", reason).drop("_p", "_c")
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    failing = tagged.where(F.col("reason").isNotNull()).select("_id", "reason")
    return clean, failing


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL.

DEDUPE_ORDER_ITEMS_SQL = """
SELECT DISTINCT order_item_id, order_item_order_id, order_item_product_id, order_item_quantity,
       order_item_subtotal, order_item_product_price FROM order_items
"""

QUARANTINE_ORDER_ITEMS_SQL = f"""
SELECT * FROM (
  SELECT l.*, CASE
      WHEN NOT EXISTS (SELECT 1 FROM retail_orders o WHERE o.order_id = l.order_item_order_id)
        THEN 'unknown_order'
      WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.order_item_product_id)
        THEN 'unknown_product'
      WHEN order_item_quantity IS NULL THEN 'null_quantity'
      WHEN order_item_quantity <= 0 THEN 'bad_quantity'
      WHEN order_item_product_price IS NULL THEN 'null_price'
      WHEN order_item_subtotal IS NULL THEN 'null_subtotal' END AS reason
  FROM ({DEDUPE_ORDER_ITEMS_SQL}) l) t
WHERE reason IS NOT NULL
"""

ORDER_STATUS_PROFILE_SQL = r"""
SELECT order_status, count(*) AS n_orders,
       upper(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) AS canonical,
       coalesce(upper(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) IN
         ('COMPLETE', 'PENDING_PAYMENT', 'PROCESSING', 'PENDING', 'CLOSED', 'ON_HOLD',
          'SUSPECTED_FRAUD', 'CANCELED', 'PAYMENT_REVIEW'), false) AS known
FROM retail_orders GROUP BY 1
"""

SUBTOTAL_MISMATCH_LINES_SQL = f"""
SELECT order_item_id, order_item_quantity, order_item_product_price, order_item_subtotal,
       CAST(order_item_quantity * order_item_product_price AS DECIMAL(38,2)) AS expected_subtotal,
       CAST(order_item_subtotal - order_item_quantity * order_item_product_price AS DECIMAL(38,2))
           AS difference
FROM ({DEDUPE_ORDER_ITEMS_SQL}) l
WHERE order_item_quantity IS NOT NULL AND order_item_product_price IS NOT NULL
  AND order_item_subtotal IS NOT NULL
  AND order_item_subtotal <> order_item_quantity * order_item_product_price
"""

CATALOG_PRICE_DRIFT_SQL = f"""
SELECT product_id, product_price AS catalog_price, count(*) AS n_lines,
       count(*) FILTER (WHERE order_item_product_price <> product_price) AS n_off,
       min(order_item_product_price) AS min_price, max(order_item_product_price) AS max_price
FROM ({DEDUPE_ORDER_ITEMS_SQL}) l JOIN products ON order_item_product_id = product_id
WHERE order_item_product_price IS NOT NULL AND product_price IS NOT NULL
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE order_item_product_price <> product_price) > 0
"""

QUARANTINE_REVIEWS_SQL = r"""
SELECT _id, reason FROM (
  SELECT _id, CASE
      WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products
                                                    WHERE product_id IS NOT NULL) THEN 'no_product'
      WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers
                                                      WHERE customer_id IS NOT NULL) THEN 'no_customer'
      WHEN NOT coalesce(regexp_matches(regexp_replace(rating, '^\s+|\s+$', '', 'g'), '^[1-5](\.0)?$'),
                        false) THEN 'no_rating'
      WHEN body IS NULL OR regexp_replace(body, '^\s+|\s+$', '', 'g') = '' THEN 'no_body' END AS reason
  FROM product_reviews) r
WHERE reason IS NOT NULL
"""


def _validate_references_sql() -> str:
    parts = []
    for table, key in KEYS:
        parts.append(f"SELECT '{table}' AS table_name, '{key}' AS column_name, 'null' AS \"check\", "
                     f"count(*) FILTER (WHERE {key} IS NULL) AS n_rows FROM {table}")
        parts.append(f"SELECT '{table}', '{key}', 'repeated', coalesce(sum(c) FILTER (WHERE c > 1), 0) "
                     f"FROM (SELECT {key}, count(*) AS c FROM {table} WHERE {key} IS NOT NULL "
                     f"GROUP BY 1) k")
    for table, column, target, target_key in REFERENCES:
        parts.append(f"SELECT '{table}', '{column}', 'null', count(*) FILTER (WHERE {column} IS NULL) "
                     f"FROM {table}")
        parts.append(f"SELECT '{table}', '{column}', 'dangling', count(*) FROM {table} t "
                     f"WHERE {column} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {target} r WHERE r.{target_key} = t.{column})")
    return "\nUNION ALL\n".join(parts)


VALIDATE_REFERENCES_SQL = _validate_references_sql()


def _column_profile_sql() -> str:
    from storeline.schemas import TABLES
    parts = []
    for table, schema in TABLES.items():
        for f in schema.fields:
            if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
                continue
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                         f"count(*) AS n_rows, count(*) - count({f.name}) AS n_null, "
                         f"count(DISTINCT {f.name}) AS n_distinct FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()
