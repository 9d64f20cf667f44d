"""Product review analytics over the review document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.columns import COMPLETE, parsed_rating
from storeline.operators.model import order_lines, orders_with_status
from storeline.operators.ranking import with_latest

# A word is a maximal run of Unicode letters, combining marks and decimal digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def review_stats_per_product(product_reviews: DataFrame) -> DataFrame:
    rating = parsed_rating("rating")
    return (product_reviews.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count(rating).alias("n_rated"),
                 F.avg(rating).alias("avg_rating"),
                 F.count(F.when(F.col("meta.verified"), 1)).alias("n_verified")))


def review_word_counts(product_reviews: DataFrame) -> DataFrame:
    """Occurrences of each word and the number of reviews using it.

    Words are the lower-cased bodies' runs of ``WORD_PATTERN``. Each review's
    words are sorted in place so that its first use of a word is marked, and one
    partially aggregated count per word gives both numbers.
    """
    bodies = product_reviews.where(F.col("body").isNotNull())
    words = bodies.select(F.array_sort(F.regexp_extract_all(F.lower("body"), F.lit(WORD_PATTERN), 0)).alias("words"))
    marked = F.transform("words", lambda w, i: F.struct(
        w.alias("word"), ((i == 0) | (w != F.get("words", i - 1))).alias("first")))
    return (words.select(F.explode(marked).alias("w")).groupBy("w.word")
            .agg(F.count(F.lit(1)).alias("n_occurrences"), F.count_if("w.first").alias("n_reviews")))


def verify_purchases(product_reviews: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """_id, claimed, purchased, order_id, order_date: the purchase behind each review.

    That is the customer's latest completed order of the product at or before
    the review (ties go to the highest order_id). Reviews and purchases are put
    in one order of customer, product and time, in which each review looks back
    at the last purchase; the shared guest account's many reviews and orders of
    one product are thus never paired.
    """
    reviews = product_reviews.select(
        F.col("customer_id").alias("_customer"), F.col("product_id").alias("_product"),
        F.col("created_at").alias("_at"), F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_order"),
        "_id", F.col("meta.verified").alias("claimed"), F.lit(None).cast(
            "struct<order_id:bigint,order_date:timestamp_ntz>").alias("_purchase"))
    done = order_lines(orders_with_status(orders, COMPLETE).where(F.col("order_date").isNotNull()), order_items)
    reviewed = reviews.where(F.col("_at").isNotNull()).select("_customer", "_product").distinct()
    purchases = (done.select(F.col("order_customer_id").alias("_customer"), F.col("order_item_product_id").alias("_product"),
                             "order_id", "order_date")
                 .join(reviewed, ["_customer", "_product"], "left_semi").distinct()
                 .select("_customer", "_product", F.col("order_date").alias("_at"), F.lit(0).alias("_kind"),
                         F.col("order_id").alias("_order"), F.lit(None).cast("string").alias("_id"),
                         F.lit(None).cast("boolean").alias("claimed"), F.struct("order_id", "order_date").alias("_purchase")))
    found = with_latest(reviews.unionByName(purchases), ["_customer", "_product"], ["_at", "_kind", "_order", "_id"],
                        "_purchase", "_found")
    return found.where("_kind = 1").select("_id", "claimed", F.col("_found").isNotNull().alias("purchased"),
                                           "_found.order_id", "_found.order_date")


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL.

REVIEW_STATS_PER_PRODUCT_SQL = r"""
SELECT product_id, count(*) AS n_reviews, count(r) AS n_rated, avg(r) AS avg_rating,
       count(*) FILTER (WHERE meta.verified) AS n_verified
FROM (SELECT product_id, meta,
             CASE WHEN regexp_matches(regexp_replace(rating, '^\s+|\s+$', '', 'g'), '^[1-5](\.0)?$')
                  THEN CAST(substr(regexp_replace(rating, '^\s+|\s+$', '', 'g'), 1, 1) AS INTEGER) END AS r
      FROM product_reviews WHERE product_id IS NOT NULL) t
GROUP BY 1
"""

REVIEW_WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS n_occurrences, count(DISTINCT _id) AS n_reviews
FROM (SELECT _id, unnest(regexp_extract_all(lower(body), '[\p{L}\p{M}\p{Nd}]+')) AS word
      FROM product_reviews WHERE body IS NOT NULL) w
GROUP BY 1
"""

REVIEW_PURCHASES_SQL = """
WITH p AS (
  SELECT DISTINCT r._id, o.order_id, o.order_date
  FROM product_reviews r JOIN retail_orders o ON o.order_customer_id = r.customer_id
    AND o.order_status = 'COMPLETE' AND o.order_date <= r.created_at
  JOIN order_items i ON i.order_item_order_id = o.order_id AND i.order_item_product_id = r.product_id),
l AS (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY order_date DESC, order_id DESC) AS rn FROM p)
SELECT r._id, r.meta.verified AS claimed, l._id IS NOT NULL AS purchased, l.order_id, l.order_date
FROM product_reviews r LEFT JOIN l ON l._id = r._id AND rn = 1
"""
