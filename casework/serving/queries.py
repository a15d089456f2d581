"""Entry points that run the exports on a warehouse built from a folder of stored record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casework.serving.csv_export import export_csv
from casework.sources.storage import create_scratch_folder
from casework.warehouse.layout import SENTENCE_MEASURES
