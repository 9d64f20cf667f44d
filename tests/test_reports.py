"""The five gold reports and their aggregates against SQL over the same tables."""

from __future__ import annotations

import pytest

from conftest import data_root
from helpers import assert_same, duck, rows, sql_rows
from storeline.plans import jobs, reports

CASES = [
    ("revenue_by_order_date", reports.REVENUE_BY_ORDER_DATE_SQL),
    ("avg_earning_per_weekday", reports.AVG_EARNING_PER_WEEKDAY_SQL),
    ("units_by_category", reports.UNITS_BY_CATEGORY_SQL),
    ("best_category_per_department", reports.BEST_CATEGORY_PER_DEPARTMENT_SQL),
    ("pending_ordersxcustomers", reports.PENDING_ORDERSXCUSTOMERS_SQL),
    ("units_by_customer_department", reports.UNITS_BY_CUSTOMER_DEPARTMENT_SQL),
    ("favorite_department_per_customer", reports.FAVORITE_DEPARTMENT_PER_CUSTOMER_SQL),
    ("full_orders", reports.FULL_ORDERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, folder, name, sql):
    root = data_root() / folder
    got = rows(getattr(jobs, name)(spark, str(root)))
    assert_same(got, sql_rows(duck(root), sql))


def test_report_columns(spark):
    root = str(data_root() / "sf0.001")
    assert jobs.avg_earning_per_weekday(spark, root).schema.simpleString() == \
        "struct<day_of_week:int,order_item_subtotal:double>"
    assert jobs.revenue_by_order_date(spark, root).schema.simpleString() == \
        "struct<order_date:timestamp_ntz,order_item_subtotal:decimal(28,2)>"
    assert jobs.full_orders(spark, root).columns == list(reports.FULL_ORDERS_COLUMNS)


def test_unknown_report_is_rejected(spark):
    with pytest.raises(ValueError):
        reports.compute_report("no_such_report", {})
