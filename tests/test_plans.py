"""Physical plans of the reports: JVM-side, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from conftest import data_root
from helpers import plan_text
from storeline.plans import jobs

REPORTS = ["avg_earning_per_weekday", "best_category_per_department", "pending_ordersxcustomers",
           "favorite_department_per_customer", "full_orders"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian_operators(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, str(data_root() / "sf0.01")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in plan


@pytest.mark.parametrize("name", ["best_category_per_department", "favorite_department_per_customer"])
def test_top_one_is_a_window_group_limit(spark, name):
    assert "WindowGroupLimit" in plan_text(getattr(jobs, name)(spark, str(data_root() / "sf0.01")))


def test_status_filter_and_columns_reach_the_scan(spark):
    plan = plan_text(jobs.avg_earning_per_weekday(spark, str(data_root() / "sf0.01")))
    assert "EqualTo(order_status,COMPLETE)" in plan
    assert "ReadSchema: struct<order_id:bigint,order_date:timestamp_ntz,order_status:string>" in plan
    assert "ReadSchema: struct<order_item_order_id:bigint,order_item_subtotal:decimal(18,2)>" in plan


def test_catalog_is_broadcast(spark):
    plan = plan_text(jobs.best_category_per_department(spark, str(data_root() / "sf0.01")))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
