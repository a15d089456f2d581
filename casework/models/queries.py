"""Run the case models with default settings on a directory of record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from casework.sources.storage import materialize, create_scratch_folder
from casework.warehouse.queries import load_linked_cases

_IDS = ("crime_id", "case_id", "record_id")
_SPLIT_ORDER = ("case_id", "crime_id", "record_id")
