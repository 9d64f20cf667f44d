from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from storeline.session import build_session

TABLES = ("departments", "categories", "products", "customers", "retail_orders", "order_items",
          "order_updates", "product_reviews")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="storeline-test-")
    session = build_session(
        "storeline-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.sql.warehouse.dir": f"{scratch}/warehouse",
              "spark.checkpoint.dir": f"{scratch}/checkpoints",
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="storeline-case-")
