"""Tests for case models: exact results against SQL, fits against brute force and holdout data."""

import json
import shutil

import numpy as np
import pytest

from casework.models import queries
from casework.models.export import export_metrics
from casework.sources.tables import read_table, overwrite_table, create_small_df
from tests.made_up import case


def test_export_requires_metrics_but_not_predictions(spark, tmp_path):
    data_dir = str(tmp_path)
    output_path = tmp_path / "metrics.json"
    metrics_df = create_small_df(
        spark, [("a task", 0.1234565)], "task string, score double"
    )
    with pytest.raises(FileNotFoundError):
        export_metrics(spark, data_dir, str(output_path))
    overwrite_table(metrics_df.limit(0), data_dir, "metrics")
    with pytest.raises(ValueError, match="is empty"):
        export_metrics(spark, data_dir, str(output_path))
    overwrite_table(metrics_df, data_dir, "metrics")
    export_metrics(spark, data_dir, str(output_path))
    expected = {"metrics": [{"task": "a task", "score": 0.123457}], "cluster_stats": []}
    assert json.loads(output_path.read_text()) == expected
