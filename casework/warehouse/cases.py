"""A common case interface for reports and models, backed by source records or the warehouse.

A case is a police row joined to a court row on the crime ID, then left-joined to that court case's
corrections records. Duplicate rows are all counted.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column in `Cases.weighted` that holds the number of cases each row represents.
WEIGHT = "weight"

FLAGS = (
    "is_missing_location_flag",
    "is_missing_verdict_flag",
    "has_corrections_record_flag",
    "is_still_incarcerated_flag",
    "is_duration_invalid_flag",
)


@dataclass(frozen=True, eq=False)
class Cases(ABC):
    """A set of cases. Only the requested attributes are read and joined."""

    conditions: tuple[tuple[str, Column], ...] = field(default=(), kw_only=True)

    @abstractmethod
    def has(self, attribute: str) -> bool:
        """Return whether the source provides this attribute."""

    @abstractmethod
    def rows(self, *attributes: str) -> DataFrame:
        """Return one row per case with the given attributes."""

    @abstractmethod
    def weighted(self, *attributes: str) -> DataFrame:
        """Return rows that each represent `WEIGHT` cases.

        Aggregate them with `case_count` and `weighted_case_mean`.
        """

    @abstractmethod
    def cities(self) -> DataFrame:
        """Return distinct `city` and `country` pairs with a non-null city, ignoring filters."""

    @abstractmethod
    def judges(self) -> DataFrame:
        """Return all known judges keyed by `judge_id`, including those with no cases."""

    def where(self, attribute: str, condition: Column) -> Self:
        """Filter cases by a condition on one attribute."""
        return replace(self, conditions=(*self.conditions, (attribute, condition)))

    def having(self, *attributes: str) -> Self:
        """Filter to cases where all the given attributes are non-null."""
        not_null_conditions = [(name, F.col(name).isNotNull()) for name in attributes]
        return replace(self, conditions=(*self.conditions, *not_null_conditions))

    def count_by(self, *attributes: str, into: str = "case_count") -> DataFrame:
        """Count cases grouped by the given attributes, excluding cases where any is null."""
        non_null_df = self.having(*attributes).weighted(*attributes)
        return non_null_df.groupBy(*attributes).agg(case_count().alias(into))


@dataclass(frozen=True, eq=False)
class StoredCases(Cases):
    """A subset of the case attributes from `origin`, joined once and reused across queries."""

    table: DataFrame
    origin: Cases

    def has(self, attribute: str) -> bool:
        return attribute in self.table.columns

    def rows(self, *attributes: str) -> DataFrame:
        df = self.table
        for _, condition in self.conditions:
            df = df.where(condition)
        return df.select(*attributes)

    def weighted(self, *attributes: str) -> DataFrame:
        return ensure_weight_column(self.rows(*attributes))

    def cities(self) -> DataFrame:
        return self.origin.cities()

    def judges(self) -> DataFrame:
        return self.origin.judges()


def case_count(condition: Column | None = None) -> Column:
    """Build an aggregate that counts cases in weighted rows, optionally filtered by `condition`."""
    weight = F.col(WEIGHT) if condition is None else F.when(condition, F.col(WEIGHT))
    return F.coalesce(F.sum(weight), F.lit(0))


def weighted_case_mean(value: Column, digits: int | None = None) -> Column:
    """Build an aggregate for the case-weighted mean of `value`, ignoring nulls."""
    mean = F.try_divide(F.sum(value * F.col(WEIGHT)), case_count(value.isNotNull()))
    return mean if digits is None else F.round(mean, digits)


def ensure_weight_column(df: DataFrame) -> DataFrame:
    """Add a `WEIGHT` column set to 1 unless the DataFrame already has one."""
    return df if WEIGHT in df.columns else df.withColumn(WEIGHT, F.lit(1).cast("long"))
