"""Reports on verdicts, sentences, and the workload and time to verdict of courts and judges."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions.numbers import percent, non_negative_or_null
from casework.functions.text import UNKNOWN
from casework.operators.summaries import grand_total
from casework.reports.trends import yearly_counts
from casework.warehouse.cases import WEIGHT, Cases, case_count, weighted_case_mean

log = logging.getLogger(__name__)

GUILTY = "Guilty"
NOT_GUILTY = "Not Guilty"
VERDICT_GROUPS = (GUILTY, NOT_GUILTY, UNKNOWN)


def verdict_group() -> Column:
    """Map the verdict to `VERDICT_GROUPS`; any verdict starting with 'Guilty' is a conviction."""
    verdict = F.col("verdict")
    return (
        F.when(verdict.startswith(GUILTY), GUILTY)
        .when(verdict == NOT_GUILTY, NOT_GUILTY)
        .otherwise(UNKNOWN)
    )


def days_to_verdict() -> Column:
    """Return the days from crime to verdict; negative if the verdict predates the crime."""
    return F.datediff("verdict_date", "crime_date")


def _get_verdict_delays(cases: Cases, *attributes: str) -> DataFrame:
    """Return weighted rows with non-null `attributes` and a non-null `delay` in days."""
    required = (*attributes, "crime_date", "verdict_date")
    return (
        cases.having(*required)
        .weighted(*required)
        .withColumn("delay", days_to_verdict())
    )


def verdict_share(cases: Cases) -> DataFrame:
    """Count cases per verdict, with each verdict's percentage of the total."""
    counts = cases.count_by("verdict").withColumnRenamed("verdict", "verdict_type")
    share = percent("case_count", grand_total(counts, "case_count"), 2)
    return counts.withColumn("verdict_share_pct", share)


def type_verdict_counts(cases: Cases) -> DataFrame:
    """Count cases per crime type and detailed verdict."""
    return cases.count_by("crime_type", "verdict").withColumnRenamed(
        "verdict", "verdict_type"
    )


def sentence_type_counts(cases: Cases) -> DataFrame:
    """Count cases per sentence type; acquittals have no sentence type."""
    return cases.count_by("sentence_type")


def court_yearly_workload(cases: Cases) -> DataFrame:
    """Count cases per court and verdict year."""
    return yearly_counts(cases, "verdict_date", "court_name", into="case_count")


def days_to_verdict_by_type(cases: Cases) -> DataFrame:
    """Compute mean days to verdict per crime type, including and excluding negative delays."""
    delay = F.col("delay")
    return (
        _get_verdict_delays(cases, "crime_type")
        .groupBy("crime_type")
        .agg(
            case_count().alias("case_count"),
            weighted_case_mean(delay, 2).alias("avg_days_to_verdict"),
            case_count(delay >= 0).alias("valid_case_count"),
            weighted_case_mean(non_negative_or_null(delay), 2).alias("valid_avg_days"),
        )
    )


def judge_court_speed(cases: Cases) -> DataFrame:
    """Compute caseload and mean days to verdict per judge name and court.

    Judges with the same name in the same court are grouped together. Cases are pre-aggregated per
    judge and court before names are joined, so a high-volume judge does not skew the join.
    """
    per_judge = (
        _get_verdict_delays(cases, "judge_id", "court_name")
        .where(F.col("delay") >= 0)
        .groupBy("judge_id", "court_name")
        .agg(
            case_count().alias(WEIGHT),
            F.sum(F.col("delay") * F.col(WEIGHT)).alias("days"),
        )
    )
    return (
        per_judge.join(
            cases.judges().select("judge_id", "judge_name"), "judge_id", "left"
        )
        .groupBy("judge_name", "court_name")
        .agg(
            case_count().alias("case_count"),
            F.round(F.sum("days") / F.sum(WEIGHT), 2).alias("avg_days_to_verdict"),
        )
    )


def verdict_delay_percentiles(
    cases: Cases, percentiles: tuple[int, ...] = (50, 90)
) -> DataFrame:
    """Compute percentiles of days to verdict for each court.

    Delays are whole days, so each court's histogram stays small regardless of case volume, and the
    percentiles derived from it are exact.
    """
    court_window = Window.partitionBy("court_name")
    histogram = (
        _get_verdict_delays(cases, "court_name")
        .where(F.col("delay") >= 0)
        .groupBy("court_name", "delay")
        .agg(case_count().alias(WEIGHT))
        .withColumn("so_far", F.sum(WEIGHT).over(court_window.orderBy("delay")))
        .withColumn("total", F.sum(WEIGHT).over(court_window))
    )

    def percentile(rank: int) -> Column:
        meets_threshold = F.col("so_far") * 100 >= F.col("total") * rank
        return F.min(F.when(meets_threshold, F.col("delay"))).alias(f"p{rank}_days")

    return histogram.groupBy("court_name").agg(
        case_count().alias("case_count"), *map(percentile, percentiles)
    )


def bail_fine_by_type(cases: Cases) -> DataFrame:
    """Compute mean bail and mean fine per crime type, ignoring negative amounts.

    If the source lacks either amount column, log a warning and return an empty DataFrame.
    """
    if cases.has("bail_amount") and cases.has("fine_amount"):
        amounts = cases.having("crime_type").weighted(
            "crime_type", "bail_amount", "fine_amount"
        )
    else:
        log.warning("skipping the bail and fine report: the amount columns are absent")
        null_amounts = dict.fromkeys(
            ("bail_amount", "fine_amount"), F.lit(None).cast("double")
        )
        amounts = cases.weighted("crime_type").limit(0).withColumns(null_amounts)
    bail = non_negative_or_null(F.col("bail_amount"))
    fine = non_negative_or_null(F.col("fine_amount"))
    return amounts.groupBy("crime_type").agg(
        weighted_case_mean(bail, 2).alias("avg_bail"),
        weighted_case_mean(fine, 2).alias("avg_fine"),
        case_count(bail.isNotNull()).alias("bail_cases"),
        case_count(fine.isNotNull()).alias("fine_cases"),
    )
