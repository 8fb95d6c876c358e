"""Shared fixtures: one local Spark session per test run, and the folder
holding the sf0.001, sf0.01 and sf0.1 input tables (``TEST_DATA_DIR``)."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from supportlake.session import local_session

TABLES = ("raw_tickets", "raw_agents", "raw_departments", "raw_calendar", "raw_surveys",
          "survey_payloads", "ticket_csv_lines", "ticket_transfers")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def run_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(run_dir):
    session = local_session(cores=4, shuffle_partitions=8, warehouse_dir=f"{run_dir}/warehouse",
                            checkpoint_dir=f"{run_dir}/checkpoints")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
