"""Run the end-to-end pipeline on a directory of feed and record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from casework.sources.storage import create_scratch_folder
