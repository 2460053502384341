"""Shared fixtures: one local Spark session, the delivered test tables and a
DuckDB connection with the same tables as views, for reference SQL."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from retailstar.session import build_session

TABLES = ["shop_categories", "shop_customers", "shop_products", "shop_orders", "shop_order_items",
          "shop_payments", "shop_reviews", "feed_categories", "feed_customers", "feed_products",
          "feed_orders", "feed_order_items"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="retailstar-tests-")
    session = build_session(shuffle_partitions=8, extra={
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "8g",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="retailstar-scratch-")


def duck_for(directory: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(directory, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def sf01_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf001_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def duck01(sf01_dir):
    return duck_for(sf01_dir)
