"""Reports on victims and defendants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.operators.frames import union_all
from casework.warehouse.cases import Cases, case_count, weighted_case_mean

# A HyperLogLog (HLL) sketch with 2^14 registers takes 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14


def ages_by_type(cases: Cases) -> DataFrame:
    """Return mean victim and defendant age per crime type, for cases with both ages non-null."""
    attributes = ("crime_type", "victim_age", "defendant_age")
    return (
        cases.having(*attributes)
        .weighted(*attributes)
        .groupBy("crime_type")
        .agg(
            weighted_case_mean(F.col("victim_age"), 2).alias("avg_victim_age"),
            weighted_case_mean(F.col("defendant_age"), 2).alias("avg_defendant_age"),
            case_count().alias("case_count"),
        )
    )


def distinct_people_estimate(cases: Cases) -> DataFrame:
    """Estimate distinct victim and defendant counts per country and crime year.

    The row with a null year is the country's rollup across all years. It merges the yearly HLL
    sketches, so a person appearing in several years is counted once without rescanning the cases.
    """
    valid_cases = cases.having("country", "crime_date")
    id_cols = {"victims": "victim_national_id", "defendants": "defendant_national_id"}

    def build_yearly_sketches(role: str, id_col: str) -> DataFrame:
        id_hash = F.when(F.isnotnull(id_col), F.xxhash64(id_col))
        return (
            valid_cases.weighted("country", "crime_date", id_col)
            .groupBy("country", F.year("crime_date").alias("year"))
            .agg(F.hll_sketch_agg(id_hash, SKETCH_BITS).alias(role))
        )

    return (
        union_all(
            build_yearly_sketches(role, id_col) for role, id_col in id_cols.items()
        )
        .groupingSets([["country", "year"], ["country"]], "country", "year")
        .agg(
            *[
                F.hll_sketch_estimate(F.hll_union_agg(role)).alias(role)
                for role in id_cols
            ]
        )
    )
