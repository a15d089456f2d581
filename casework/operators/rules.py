"""Data quality rules, defined as named conditions that flag invalid rows."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions.numbers import percent
from casework.operators.frames import with_column_evaluated_once

ISSUE_COUNT = "blocking_issue_count"


def apply_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add a 0/1 violation flag per rule and a total count. A null condition is not a violation."""
    flags = {
        name: F.when(violation, 1).otherwise(0) for name, violation in rules.items()
    }
    issue_count = reduce(operator.add, map(F.col, rules))
    return with_column_evaluated_once(df.withColumns(flags), ISSUE_COUNT, issue_count)


def passes_rules() -> Column:
    """Return whether a row from `apply_rules` passes every rule."""
    return F.col(ISSUE_COUNT) == 0


def failed_rule_names(rule_names: Sequence[str]) -> Column:
    """Return the names of a row's failed rules as a sorted, comma-separated string."""
    return F.concat_ws(
        ",", *[F.when(F.col(name) == 1, name) for name in sorted(rule_names)]
    )


def summarise_rules(flagged_df: DataFrame, rule_names: Sequence[str]) -> DataFrame:
    """Compute checked and failed row counts and the failure rate per rule in a single pass."""
    totals = flagged_df.agg(
        F.count("*").alias("checked_lines"),
        *[F.count_if(F.col(name) == 1).alias(name) for name in rule_names],
    )
    return totals.unpivot(
        "checked_lines", list(rule_names), "rule", "failed_lines"
    ).select(
        "rule",
        "checked_lines",
        "failed_lines",
        percent("failed_lines", "checked_lines", 2).alias("failed_pct"),
    )
