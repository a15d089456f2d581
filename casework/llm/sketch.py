"""Mergeable quantile sketches stored as DataFrame rows (Masson et al., "DDSketch", VLDB 2019).

A sketch counts non-negative values in logarithmic buckets. Merging sums the counts, so a sketch is
independent of the input partitioning, sketches from separate runs or groups can be combined, and
every quantile is accurate to within `RELATIVE_ERROR`. Values between 1e-9 and 1e9 need at most
about 2,000 buckets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Far enough below all other buckets that its value underflows to exactly 0.
ZERO_BUCKET = -1_000_000


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build one sketch per group: the `count` of values in each `bucket`."""
    bucket = F.when(
        F.col(value_col) > 0, F.ceil(F.log(value_col) / math.log(BUCKET_GROWTH_FACTOR))
    )
    return df.groupBy(
        *group_cols, bucket.otherwise(ZERO_BUCKET).alias("bucket")
    ).count()


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple runs into one sketch per group."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's `count` and one named column per requested quantile (0 to 1)."""
    window = Window.partitionBy(*group_cols)
    cumulative = sketches.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy("bucket")),
            "all": F.sum("count").over(window),
        }
    )
    bucket_value = F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") * (
        2 / (BUCKET_GROWTH_FACTOR + 1)
    )
    return cumulative.groupBy(*group_cols).agg(
        F.sum("count").alias("count"),
        *(
            F.min(
                F.when(F.col("reached") >= quantile * F.col("all"), bucket_value)
            ).alias(name)
            for name, quantile in quantiles.items()
        ),
    )
