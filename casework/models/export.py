"""Export the model job's results as a single JSON summary for the dashboard."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators.frames import union_all
from casework.sources.storage import write_text
from casework.sources.tables import read_optional_table, read_table
from casework.warehouse.cases import (
    ensure_weight_column,
    case_count,
    weighted_case_mean,
)

# Maps each top-level JSON array to the key field that identifies its entries.
_SECTION_KEYS = {"metrics": "task", "cluster_stats": "cluster_id"}
_TEXT_FIELDS = ("status", "reason")


def export_metrics(spark: SparkSession, models_dir: str, output_path: str) -> None:
    """Write a JSON summary of the tables in `models_dir`, overwriting `output_path`.

    The summary has one entry per task and per cluster. The metrics table is required; the
    predictions table is optional.
    """
    metrics = read_table(spark, models_dir, "metrics")
    rounded = {
        name: F.round(name, 6) for name, dtype in metrics.dtypes if dtype == "double"
    }
    tasks = metrics.withColumns(rounded).collect()
    if not tasks:
        raise ValueError(f"the metrics table in {models_dir} is empty")
    predictions = read_optional_table(spark, models_dir, "cluster_predictions")
    clusters = [] if predictions is None else cluster_stats(predictions).collect()
    payload = {
        section: [
            row.asDict()
            for row in sorted(rows, key=lambda row: row[_SECTION_KEYS[section]])
        ]
        for section, rows in zip(_SECTION_KEYS, (tasks, clusters))
    }
    write_text(spark, output_path, json.dumps(payload, indent=2))


def cluster_stats(predictions: DataFrame) -> DataFrame:
    """Compute each cluster's size, mean days served, and corrections and incarceration rates."""
    return (
        ensure_weight_column(predictions)
        .groupBy("cluster_id")
        .agg(
            case_count().alias("count"),
            weighted_case_mean(F.col("sentence_duration_safe"), 2).alias(
                "avg_sentence"
            ),
            weighted_case_mean(F.col("has_corrections_record_flag"), 4).alias(
                "corrections_rate"
            ),
            weighted_case_mean(F.col("is_still_incarcerated_flag"), 4).alias(
                "incarceration_rate"
            ),
        )
    )


def read_exported_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read an export's numeric fields in long format: `section`, `entry`, `field` and `value`."""
    schema = ", ".join(
        f"{section} array<map<string,string>>" for section in _SECTION_KEYS
    )
    export_df = spark.read.schema(schema).json(path, multiLine=True)
    numeric_value = F.col("value").try_cast("double")
    return union_all(
        export_df.select(F.explode(section).alias("fields"))
        .select(
            F.col("fields")[key].alias("entry"),
            F.explode("fields").alias("field", "value"),
        )
        .where(~F.col("field").isin(key, *_TEXT_FIELDS))
        .select(F.lit(section).alias("section"), "entry", "field", numeric_value)
        for section, key in _SECTION_KEYS.items()
    )
