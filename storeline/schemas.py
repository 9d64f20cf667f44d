"""Declared schemas of the shop's source tables.

Every column is nullable. Ids are 64-bit integers, money is decimal(18,2) so
that sums do not depend on partition order, and timestamps carry no time zone
(``timestamp_ntz``) so that a session zone can never move a weekday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


DEPARTMENTS = _fields(("department_id", T.LongType()), ("department_name", T.StringType()))

CATEGORIES = _fields(
    ("category_id", T.LongType()),
    ("category_department_id", T.LongType()),
    ("category_name", T.StringType()),
)

PRODUCTS = _fields(
    ("product_id", T.LongType()),
    ("product_category_id", T.LongType()),
    ("product_name", T.StringType()),
    ("product_description", T.StringType()),
    ("product_price", MONEY),
    ("product_image", T.StringType()),
)

CUSTOMERS = _fields(
    ("customer_id", T.LongType()),
    ("customer_fname", T.StringType()),
    ("customer_lname", T.StringType()),
    ("customer_email", T.StringType()),
    ("customer_password", T.StringType()),
    ("customer_street", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_state", T.StringType()),
    ("customer_zipcode", T.StringType()),
)

ORDERS = _fields(
    ("order_id", T.LongType()),
    ("order_date", T.TimestampNTZType()),
    ("order_customer_id", T.LongType()),
    ("order_status", T.StringType()),
)

ORDER_ITEMS = _fields(
    ("order_item_id", T.LongType()),
    ("order_item_order_id", T.LongType()),
    ("order_item_product_id", T.LongType()),
    ("order_item_quantity", T.LongType()),
    ("order_item_subtotal", MONEY),
    ("order_item_product_price", MONEY),
)

ORDER_UPDATES = _fields(
    ("order_id", T.LongType()),
    ("seq", T.LongType()),
    ("op", T.StringType()),
    ("order_date", T.TimestampNTZType()),
    ("order_customer_id", T.LongType()),
    ("order_status", T.StringType()),
    ("changed_at", T.TimestampNTZType()),
    ("ingested_at", T.TimestampNTZType()),
)

REVIEW_META = _fields(
    ("device", T.StringType()),
    ("verified", T.BooleanType()),
    ("helpful_votes", T.LongType()),
)

PRODUCT_REVIEWS = _fields(
    ("_id", T.StringType()),
    ("product_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("rating", T.StringType()),
    ("title", T.StringType()),
    ("body", T.StringType()),
    ("tags", T.ArrayType(T.StringType(), True)),
    ("meta", REVIEW_META),
    ("created_at", T.TimestampNTZType()),
)

# Table name -> declared schema. ``retail_orders`` is the order table.
TABLES: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "retail_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_updates": ORDER_UPDATES,
    "product_reviews": PRODUCT_REVIEWS,
}

# What the payment provider and the web shop export: not tables of the shop database.
EXPORTS: dict[str, T.StructType] = {
    "order_payments": _fields(
        ("payment_id", T.LongType()), ("order_id", T.LongType()), ("card_id", T.LongType()),
        ("card_country", T.StringType()), ("buyer_country", T.StringType()), ("amount", MONEY),
        ("outcome", T.StringType()), ("paid_at", T.TimestampNTZType())),
    "site_visits": _fields(
        ("visit_id", T.LongType()), ("customer_id", T.LongType()), ("channel", T.StringType()),
        ("pages", T.LongType()), ("started_at", T.TimestampNTZType())),
}

# The relational tables of the shop database and its document collections.
RELATIONAL_TABLES = ("departments", "categories", "products", "customers",
                     "retail_orders", "order_items")
DOCUMENT_COLLECTIONS = ("product_reviews",)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, in declared order, cast to their types.

    Columns the schema does not name are dropped; a cast to the type a column
    already has is removed by the optimizer, so conforming a typed source is free.
    """
    present = {name.lower(): name for name in df.columns}
    cols: list[Column] = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            raise ValueError(f"column {field.name!r} is missing; found {df.columns}")
        cols.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)
