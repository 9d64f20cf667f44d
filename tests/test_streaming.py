"""Streaming jobs on a small made-up change stream delivered in three files,
with a stop and restart between deliveries."""

from __future__ import annotations

import datetime as dt
import shutil

import numpy as np

from conftest import data_root
from storeline import schemas
from storeline.ml import orders as ml_orders
from storeline.sources.tables import read_table

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def _change(order_id, seq, op, status, changed_h, ingested_h):
    return (order_id, seq, op, T0, 7, status, T0 + dt.timedelta(hours=changed_h),
            T0 + dt.timedelta(hours=ingested_h))


# Made-up deliveries: order 1 is updated twice and its older change arrives
# late; order 2 is created and deleted; order 3's change is delivered twice;
# two changes are malformed (unknown op, update without a status).
DELIVERIES = [
    [_change(1, 1, "c", "PENDING", 0, 0), _change(1, 3, "u", "COMPLETE", 2, 2.1),
     _change(2, 4, "c", "PENDING", 1, 1.1)],
    [_change(1, 2, "u", "PROCESSING", 1, 30), _change(3, 5, "u", "CLOSED", 3, 30.5),
     _change(2, 6, "d", None, 4, 31), _change(4, 7, "x", "PENDING", 5, 31)],
    [_change(3, 5, "u", "CLOSED", 3, 40), _change(5, 8, "u", None, 6, 41),
     _change(5, 9, "c", "ON_HOLD", 6, 41)],
]


def test_demand_forecast_matches_least_squares(spark):
    root = str(data_root() / "sf0.01")
    tables = [read_table(spark, root, n) for n in ("retail_orders", "order_items", "products",
                                                   "categories")]
    monthly = ml_orders.monthly_category_units(*tables).collect()
    months = sorted({r.month for r in monthly})
    series: dict[int, list[float]] = {}
    for r in monthly:
        series.setdefault(r.category_id, [0.0] * len(months))[months.index(r.month)] = float(r.units)
    got = {r.category_id: r.forecast_units
           for r in ml_orders.demand_forecast(*tables).select("category_id", "forecast_units").collect()}
    for cat, ys in series.items():
        slope, intercept = np.polyfit(np.arange(len(ys)), ys, 1)
        assert abs(got[cat] - max(0.0, intercept + slope * len(ys))) < 1e-6
