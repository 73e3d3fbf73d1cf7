"""Shared fixtures: one local Spark session and the folders of the test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1``; a
``odd`` folder beside them, when present, holds a small copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])
ODD_DIR = DATA_ROOT / "odd"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(DATA_ROOT / "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return str(DATA_ROOT / "sf0.01")


def data_dirs() -> list[str]:
    dirs = [str(DATA_ROOT / "sf0.001")]
    if ODD_DIR.exists():
        dirs.append(str(ODD_DIR))
    return dirs


def rows_of(df, digits: int = 6) -> list[tuple]:
    """Rows as sorted tuples with floats rounded, for comparing results that have no order."""
    def norm(v):
        if isinstance(v, float):
            return "nan" if v != v else round(v, digits)
        return v
    out = [tuple(norm(x) for x in r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
