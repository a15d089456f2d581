"""User-selected case filters for the dashboard."""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from casework.warehouse.cases import Cases

DATE_ROLES = ("crime_date", "verdict_date", "imprisonment_start_date", "release_date")


@dataclass(frozen=True)
class CaseFilter:
    """Allowed values per attribute; an empty list allows all. `years` applies to `date_role`.

    Cases with a null `date_role` date, crime type, country or city are always excluded, since no
    filter value could match them. Values are never interpolated into SQL and need no escaping.
    """

    years: Sequence[int] = ()
    crime_types: Sequence[str] = ()
    countries: Sequence[str] = ()
    cities: Sequence[str] = ()
    date_role: str = "crime_date"

    def __post_init__(self) -> None:
        if self.date_role not in DATE_ROLES:
            raise ValueError(f"the date role must be one of {', '.join(DATE_ROLES)}")

    def conditions(self) -> dict[str, Column]:
        """Return the filter condition for each attribute."""
        allowed_values = {
            "crime_type": self.crime_types,
            "country": self.countries,
            "city": self.cities,
        }
        conditions = {
            attribute: (
                F.col(attribute).isin(*values) if values else F.isnotnull(attribute)
            )
            for attribute, values in allowed_values.items()
        }
        # Date ranges, unlike functions of the date, allow predicate pushdown to the Parquet scan.
        year_conditions = [
            F.col(self.date_role).between(dt.date(year, 1, 1), dt.date(year, 12, 31))
            for year in self.years
        ]
        date_condition = (
            reduce(operator.or_, year_conditions)
            if year_conditions
            else F.isnotnull(self.date_role)
        )
        return {self.date_role: date_condition, **conditions}

    def of(self, cases: Cases) -> Cases:
        """Return the cases that match this filter."""
        for attribute, condition in self.conditions().items():
            cases = cases.where(attribute, condition)
        return cases


NO_FILTER = CaseFilter()
