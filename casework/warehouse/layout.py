"""Star schema definitions: the dimension tables, the fact table and its foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

from casework.warehouse.cases import FLAGS


@dataclass(frozen=True)
class Dimension:
    """A dimension table's name, surrogate key, natural key and descriptive attributes."""

    name: str
    key: str
    natural_key: tuple[str, ...]
    details: tuple[str, ...] = ()


DATE = Dimension("dim_date", "date_key", ("full_date",))
CRIME_TYPE = Dimension("dim_crime_type", "crime_type_key", ("crime_type",))
CITY = Dimension("dim_city", "city_key", ("city_name", "country_name"))
COURT = Dimension("dim_court", "court_key", ("court_name",))
SENTENCE_TYPE = Dimension("dim_sentence_type", "sentence_type_key", ("sentence_type",))
VERDICT_TYPE = Dimension("dim_verdict_type", "verdict_type_key", ("verdict_type",))
RELEASE_REASON = Dimension(
    "dim_release_reason", "release_reason_key", ("release_reason",)
)
GEOLOCATION = Dimension("dim_geolocation", "geolocation_key", ("latitude", "longitude"))
OFFICER = Dimension("dim_officer", "officer_key", ("officer_id",))
JUDGE = Dimension(
    "dim_judge", "judge_key", ("judge_id",), ("judge_years_of_experience",)
)
VICTIM = Dimension(
    "dim_victim", "victim_key", ("victim_national_id",), ("victim_age", "victim_gender")
)
DEFENDANT = Dimension(
    "dim_defendant", "defendant_key", ("defendant_national_id",), ("defendant_age",)
)

VALUE_LISTS = (CRIME_TYPE, COURT, SENTENCE_TYPE, VERDICT_TYPE, RELEASE_REASON)
# Low-cardinality dimensions barely grow with data volume and use sequential keys from 1 to n.
NUMBERED_DIMENSIONS = (DATE, CITY, *VALUE_LISTS)
# High-cardinality dimensions grow with data volume and use hashed keys.
HASHED_DIMENSIONS = (GEOLOCATION, OFFICER, JUDGE, VICTIM, DEFENDANT)
# List the large dimensions first so that jobs iterating over all tables start with them.
DIMENSIONS = (*HASHED_DIMENSIONS, *NUMBERED_DIMENSIONS)
DIMENSIONS_BY_NAME = {dimension.name: dimension for dimension in DIMENSIONS}

FACT = "fact_crime_case"
FACT_KEY = "crime_case_key"
TABLES = (FACT, *DIMENSIONS_BY_NAME)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key column in the fact table and the case attributes it represents."""

    name: str
    dimension: Dimension
    attributes: tuple[str, ...]

    @property
    def columns(self) -> dict[str, str]:
        """Map each case attribute available through this key to its dimension column."""
        natural_key_mapping = dict(zip(self.attributes, self.dimension.natural_key))
        return natural_key_mapping | {name: name for name in self.dimension.details}


FOREIGN_KEYS = (
    ForeignKey("crime_type_key", CRIME_TYPE, ("crime_type",)),
    ForeignKey("city_key", CITY, ("city", "country")),
    ForeignKey("geolocation_key", GEOLOCATION, ("latitude", "longitude")),
    ForeignKey("court_key", COURT, ("court_name",)),
    ForeignKey("judge_key", JUDGE, ("judge_id",)),
    ForeignKey("officer_key", OFFICER, ("officer_id",)),
    ForeignKey("victim_key", VICTIM, ("victim_national_id",)),
    ForeignKey("sentence_type_key", SENTENCE_TYPE, ("sentence_type",)),
    ForeignKey("verdict_type_key", VERDICT_TYPE, ("verdict",)),
    ForeignKey("defendant_key", DEFENDANT, ("defendant_national_id",)),
    ForeignKey("crime_date_key", DATE, ("crime_date",)),
    ForeignKey("verdict_date_key", DATE, ("verdict_date",)),
    ForeignKey("imprisonment_start_date_key", DATE, ("imprisonment_start_date",)),
    ForeignKey("release_date_key", DATE, ("release_date",)),
    ForeignKey("release_reason_key", RELEASE_REASON, ("release_reason",)),
)

# Rows within each fact table file are sorted by this key.
FACT_SORT_KEY = next(key for key in FOREIGN_KEYS if key.name == "crime_date_key")

# Maps case attributes stored directly in the fact table to their column names. Note that
# sentence_duration is the number of days served, not the length of the sentence imposed.
MEASURES = {"days_served": "sentence_duration", **{flag: flag for flag in FLAGS}}
# Optional measures, included in the fact table only when requested.
SENTENCE_MEASURES = ("bail_amount", "fine_amount", "sentence_months")
