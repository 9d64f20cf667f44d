"""Analytics, customer, review and quality queries against SQL over the same tables."""

from __future__ import annotations

import pytest

from conftest import data_root
from helpers import assert_same, duck, rows, sql_rows
from storeline.operators import itemsets
from storeline.plans import changelog, customers, jobs, payments, quality, reviews, sales

CASES = [
    ("revenue_by_department_day", sales.REVENUE_BY_DEPARTMENT_DAY_SQL),
    ("revenue_rollup_department_category", sales.REVENUE_ROLLUP_DEPARTMENT_CATEGORY_SQL),
    ("monthly_revenue_by_category", sales.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    ("top_products_by_revenue", sales.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("top_products_per_category", sales.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("category_share_of_department", sales.CATEGORY_SHARE_OF_DEPARTMENT_SQL),
    ("revenue_by_state", sales.REVENUE_BY_STATE_SQL),
    ("running_revenue", sales.RUNNING_REVENUE_SQL),
    ("revenue_moving_average_7d", sales.REVENUE_MOVING_AVERAGE_7D_SQL),
    ("weekday_hour_order_counts", sales.WEEKDAY_HOUR_ORDER_COUNTS_SQL),
    ("order_status_funnel_monthly", sales.ORDER_STATUS_FUNNEL_MONTHLY_SQL),
    ("pending_order_aging", sales.PENDING_ORDER_AGING_SQL),
    ("product_daily_units", sales.PRODUCT_DAILY_UNITS_SQL),
    ("orders_without_lines", sales.ORDERS_WITHOUT_LINES_SQL),
    ("customer_lifetime_value", customers.CUSTOMER_LIFETIME_VALUE_SQL),
    ("customer_rfm", customers.CUSTOMER_RFM_SQL),
    ("customer_order_gaps", customers.CUSTOMER_ORDER_GAPS_SQL),
    ("cohort_retention", customers.COHORT_RETENTION_SQL),
    ("new_vs_returning_customers", customers.NEW_VS_RETURNING_CUSTOMERS_SQL),
    ("repeat_purchase_rate", customers.REPEAT_PURCHASE_RATE_SQL),
    ("favorite_category_per_customer", customers.FAVORITE_CATEGORY_PER_CUSTOMER_SQL),
    ("customer_360", customers.CUSTOMER_360_SQL),
    ("namesake_customers", customers.NAMESAKE_CUSTOMERS_SQL),
    ("review_stats_per_product", reviews.REVIEW_STATS_PER_PRODUCT_SQL),
    ("order_status_profile", quality.ORDER_STATUS_PROFILE_SQL),
    ("subtotal_mismatch_lines", quality.SUBTOTAL_MISMATCH_LINES_SQL),
    ("catalog_price_drift", quality.CATALOG_PRICE_DRIFT_SQL),
    ("quarantine_order_items", quality.QUARANTINE_ORDER_ITEMS_SQL),
    ("dedupe_order_items", quality.DEDUPE_ORDER_ITEMS_SQL),
    ("quarantine_reviews", quality.QUARANTINE_REVIEWS_SQL),
    ("basket_pairs", itemsets.BASKET_PAIRS_SQL),
    ("review_word_counts", reviews.REVIEW_WORD_COUNTS_SQL),
    ("validate_references", quality.VALIDATE_REFERENCES_SQL),
    ("column_profile", quality.COLUMN_PROFILE_SQL),
    ("basket_size_distribution", sales.BASKET_SIZE_DISTRIBUTION_SQL),
    ("fulfilment_time_by_month", changelog.FULFILMENT_TIME_BY_MONTH_SQL),
    ("reconcile_payments", payments.RECONCILE_PAYMENTS_SQL),
    ("revenue_by_visit_channel", payments.REVENUE_BY_VISIT_CHANNEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, folder, name, sql):
    root = data_root() / folder
    got = rows(getattr(jobs, name)(spark, str(root)))
    assert_same(got, sql_rows(duck(root), sql))


def test_payments_without_an_order_are_kept(spark, scratch_dir):
    root = data_root() / "sf0.001"
    jobs.reconcile_payments(spark, str(root), out=scratch_dir)
    assert_same(rows(spark.read.parquet(f"{scratch_dir}/payments_without_order")), sql_rows(duck(root), """
        SELECT * FROM order_payments p WHERE NOT EXISTS (SELECT 1 FROM retail_orders o WHERE o.order_id = p.order_id)"""))
