"""End-to-end tests for the CLI commands, using synthetic landing-zone messages."""

import json
import shlex
import subprocess
import sys
from pathlib import Path

import pytest

from casework import cli
from casework.reports.duckdb_sql import ATTRITION_FUNNEL, TOP_CITIES
from casework.sources.tables import read_parquet
from casework.warehouse.duckdb_sql import BROKEN_LINKS
from casework.warehouse.layout import FACT, FACT_KEY


@pytest.fixture
def written(spark, tmp_path):
    return lambda name="out": read_parquet(spark, str(tmp_path / name))


def test_module_entry_point_prints_help():
    root = Path(cli.__file__).parents[2]
    usage = subprocess.check_output(
        [sys.executable, "-m", "casework", "report", "-h"], cwd=root
    )
    assert b"--date-role" in usage
