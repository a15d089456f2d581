"""The case spine: police, court and corrections records joined into cases.

Each attribute comes from its authoritative source. In particular, the defendant comes from the
court record, even if a corrections record names someone else.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions.dates import duration_in_months
from casework.operators.frames import is_small
from casework.operators.numbering import repeat_rows
from casework.operators.skew import (
    HotKeys,
    find_hot_keys,
    filter_to_hot_keys,
    salted_join,
    get_max_salt_buckets,
)
from casework.sources.records import HotJoinKeys, Records
from casework.sources.storage import materialize
from casework.warehouse.cases import WEIGHT, Cases, ensure_weight_column
from casework.warehouse.people import (
    get_prosecuted_crimes,
    resolve_defendants,
    resolve_judges,
    resolve_victims,
)

# Present in both sources. The police value takes precedence, falling back to the court's if null.
SHARED_ATTRIBUTES = ("source_system", "crime_type")
POLICE_ATTRIBUTES = (
    "crime_date",
    "country",
    "city",
    "latitude",
    "longitude",
    "officer_id",
    "victim_national_id",
)
COURT_ATTRIBUTES = (
    "verdict",
    "verdict_date",
    "judge_id",
    "court_name",
    "bail_amount",
    "fine_amount",
    "sentence_type",
    "defendant_national_id",
    "defendant_name",
)
PRISON_ATTRIBUTES = (
    "prison_name",
    "imprisonment_start_date",
    "release_date",
    "release_reason",
)
SPINE_ATTRIBUTES = (
    "crime_id",
    "case_id",
    "record_id",
    *SHARED_ATTRIBUTES,
    *POLICE_ATTRIBUTES,
    *COURT_ATTRIBUTES,
    *PRISON_ATTRIBUTES,
)
# Source timestamps that distinguish the versions of a record.
TIMESTAMP_COLUMNS = ("police_stamp", "court_stamp", "prison_stamp")
_PRISON_FLAGS = ("has_corrections_record_flag", "is_still_incarcerated_flag")


@dataclass(frozen=True)
class _PersonLookup:
    """Attributes looked up from the resolved person record instead of the case's source row."""

    id_column: str
    attributes: tuple[str, ...]
    resolve: Callable[[Records], DataFrame]


_VICTIM = _PersonLookup(
    "victim_national_id", ("victim_age", "victim_gender"), resolve_victims
)
_DEFENDANT = _PersonLookup(
    "defendant_national_id", ("defendant_age",), resolve_defendants
)
_JUDGE = _PersonLookup(
    "judge_id",
    ("judge_years_of_experience",),
    lambda records: resolve_judges(records.court),
)


def build_case_spine(records: Records) -> DataFrame:
    """Build one denormalized row per case, dropping unmatched crimes and court cases."""
    cases = LinkedCases(records)
    return cases.rows(*filter(cases.has, SPINE_ATTRIBUTES))


@dataclass(frozen=True, eq=False)
class LinkedCases(Cases):
    """Cases joined on demand from the source records."""

    records: Records

    def has(self, attribute: str) -> bool:
        if attribute == "sentence_months":
            return {"sentence_duration", "sentence_unit"} <= set(
                self.records.court.columns
            )
        if attribute in COURT_ATTRIBUTES:
            return attribute in self.records.court.columns
        return (
            attribute not in PRISON_ATTRIBUTES
            or attribute in self.records.corrections.columns
        )

    def rows(self, *attributes: str) -> DataFrame:
        hot_keys = self.records.hot_or_multiplying
        if hot_keys.multiply:
            # Salting cannot split identical rows, so collapse them for the join and expand after.
            weighted = materialize(self._weighted(attributes, hot_keys, merge=True))
            return repeat_rows(weighted, WEIGHT, "_copy").select(*attributes)
        required = self._wanted(attributes)
        court_cases = self._with_stays(
            self._court(required), self._prison(required), hot_keys
        )
        return self._with_crimes(
            court_cases, self._police(required), required, hot_keys
        ).select(*attributes)

    def weighted(self, *attributes: str) -> DataFrame:
        """Return rows weighted by their join fan-out instead of materializing it.

        Rows with the same id and required attributes are pre-aggregated before each join, and their
        weights are multiplied after it. A crime with a million police rows and a million court rows
        thus yields a few rows instead of a trillion. Pre-aggregation doubles the shuffles, so large
        tables skip it unless they have a hot join key.
        """
        records = self.records
        if is_small(records.police) or is_small(records.court):
            return self._weighted(attributes, records.hot, merge=True)
        hot_keys = records.hot_or_multiplying
        has_hot_keys = any(
            (
                hot_keys.crimes_in_police,
                hot_keys.crimes_in_court,
                hot_keys.cases_in_court,
            )
        )
        return self._weighted(attributes, hot_keys, merge=has_hot_keys)

    def merged(self, *attributes: str) -> DataFrame:
        """Return one weighted row per distinct combination of attribute values."""
        hot_keys = self.records.hot_or_multiplying
        df = (
            self._weighted(attributes, hot_keys, True)
            if hot_keys.multiply
            else self.rows(*attributes)
        )
        return _aggregate_weights(ensure_weight_column(df))

    def cities(self) -> DataFrame:
        locations = get_prosecuted_crimes(self.records, "city", "country").drop(
            "crime_id"
        )
        return locations.where(F.col("city").isNotNull()).distinct()

    def judges(self) -> DataFrame:
        return resolve_judges(self.records.court)

    def _weighted(
        self, attributes: Collection[str], hot_keys: HotJoinKeys, merge: bool
    ) -> DataFrame:
        """Join the sources into weighted rows, pre-aggregating the inputs if `merge` is set.

        If one side of a join has one row per key, the other side needs no pre-aggregation.
        """
        required = self._wanted(attributes)
        court_cases = self._weighted_trials(required, hot_keys, merge)
        crimes = ensure_weight_column(self._police(required))
        if merge:
            court_cases = _aggregate_weights(court_cases)
            if court_cases.columns != ["crime_id", WEIGHT]:
                crimes = _aggregate_weights(crimes)
        cases = self._with_crimes(
            court_cases,
            crimes.withColumnRenamed(WEIGHT, "_reports"),
            required,
            hot_keys,
        )
        return cases.select(
            *attributes, (F.col(WEIGHT) * F.col("_reports")).alias(WEIGHT)
        )

    def _weighted_trials(
        self, required: set[str], hot_keys: HotJoinKeys, merge: bool
    ) -> DataFrame:
        """Left-join court rows to their corrections records and multiply the weights."""
        court = ensure_weight_column(self._court(required))
        corrections = ensure_weight_column(self._prison(required))
        if corrections.columns == ["case_id", WEIGHT]:
            corrections = _aggregate_weights(corrections).where(F.col(WEIGHT) > 1)
        elif merge:
            court = _aggregate_weights(court)
            corrections = _aggregate_weights(corrections)
        court_cases = self._with_stays(
            court, corrections.withColumnRenamed(WEIGHT, "_stays"), hot_keys
        )
        court_cases = court_cases.withColumn(
            WEIGHT, F.col(WEIGHT) * F.coalesce("_stays", F.lit(1))
        )
        return (
            court_cases.drop("_stays")
            if "case_id" in required
            else court_cases.drop("_stays", "case_id")
        )

    def _wanted(self, attributes: Collection[str]) -> set[str]:
        """Return the requested attributes plus those needed by post-join filters."""
        return {*attributes, *[name for name, _ in self._late_conditions()]}

    def _late_conditions(self) -> list[tuple[str, Column]]:
        pushdown_attributes = (*POLICE_ATTRIBUTES, *COURT_ATTRIBUTES)
        return [
            (name, condition)
            for name, condition in self.conditions
            if name not in pushdown_attributes
        ]

    def _police(self, required: set[str]) -> DataFrame:
        derived = {
            "is_missing_location_flag": F.isnull("latitude") | F.isnull("longitude"),
            "police_stamp": F.col("ingested_at"),
        }
        df = self._meeting_conditions(self.records.police, POLICE_ATTRIBUTES)
        for name, condition in self.conditions:
            if name in SHARED_ATTRIBUTES:
                df = df.where(condition | F.isnull(name))
        df = df.select(
            "crime_id",
            *[
                F.col(name).alias(f"_police_{name}")
                for name in SHARED_ATTRIBUTES
                if name in required
            ],
            *_select_attributes(
                POLICE_ATTRIBUTES,
                derived,
                required | _get_person_join_keys(required, _VICTIM),
            ),
        )
        return self._with_person(df, _VICTIM, self.records.police, required)

    def _court(self, required: set[str]) -> DataFrame:
        derived = {
            "is_missing_verdict_flag": F.isnull("verdict_date"),
            "court_stamp": F.col("ingested_at"),
        }
        if "sentence_months" in required:
            derived["sentence_months"] = duration_in_months(
                "sentence_duration", "sentence_unit"
            )
        df = self._meeting_conditions(self.records.court, COURT_ATTRIBUTES).select(
            "case_id",
            F.col("linked_crime_id").alias("crime_id"),
            *_select_attributes(
                (*SHARED_ATTRIBUTES, *COURT_ATTRIBUTES),
                derived,
                required | _get_person_join_keys(required, _DEFENDANT, _JUDGE),
            ),
        )
        for lookup in (_JUDGE, _DEFENDANT):
            df = self._with_person(df, lookup, self.records.court, required)
        return df

    def _prison(self, required: set[str]) -> DataFrame:
        days_served = F.datediff("release_date", "imprisonment_start_date")
        is_incarcerated = F.isnotnull("imprisonment_start_date") & F.isnull(
            "release_date"
        )
        derived = {
            "days_served": F.when(days_served >= 0, days_served),
            "is_duration_invalid_flag": days_served < 0,
            "has_corrections_record_flag": F.lit(True),
            "is_still_incarcerated_flag": is_incarcerated,
            "prison_stamp": F.col("ingested_at"),
        }
        return self.records.corrections.select(
            F.col("linked_case_id").alias("case_id"),
            *_select_attributes(("record_id", *PRISON_ATTRIBUTES), derived, required),
        )

    def _meeting_conditions(
        self, df: DataFrame, attributes: Collection[str]
    ) -> DataFrame:
        for name, condition in self.conditions:
            if name in attributes:
                df = df.where(condition)
        return df

    def _with_person(
        self,
        df: DataFrame,
        lookup: _PersonLookup,
        source_df: DataFrame,
        required: set[str],
    ) -> DataFrame:
        attributes = [name for name in lookup.attributes if name in required]
        if not attributes:
            return df
        join_key = lookup.id_column
        people = lookup.resolve(self.records).select(join_key, *attributes)
        df = salted_join(
            df,
            people,
            join_key,
            "left",
            hot_left=find_hot_keys(source_df, join_key)[join_key],
        )
        return df if join_key in required else df.drop(join_key)

    def _with_stays(
        self, court: DataFrame, corrections: DataFrame, hot_keys: HotJoinKeys
    ) -> DataFrame:
        return salted_join(
            court,
            corrections,
            "case_id",
            "left",
            hot_keys.cases_in_court,
            hot_keys.cases_in_corrections,
        )

    def _with_crimes(
        self,
        court_cases: DataFrame,
        crimes: DataFrame,
        required: set[str],
        hot_keys: HotJoinKeys,
    ) -> DataFrame:
        hot_crime_keys = self._hot_crimes(hot_keys)
        cases = salted_join(
            crimes,
            court_cases,
            "crime_id",
            "inner",
            hot_keys.crimes_in_police,
            hot_crime_keys,
        )
        coalesced = {
            name: F.coalesce(f"_police_{name}", name) for name in SHARED_ATTRIBUTES
        }
        coalesced |= {name: F.coalesce(name, F.lit(False)) for name in _PRISON_FLAGS}
        cases = cases.withColumns(
            {name: coalesced[name] for name in coalesced if name in required}
        )
        for _, condition in self._late_conditions():
            cases = cases.where(condition)
        return cases

    def _hot_crimes(self, hot_keys: HotJoinKeys) -> HotKeys:
        """Return crime ids that are hot keys in court or have a hot case id in corrections."""
        records = self.records
        hot_crime_keys = hot_keys.crimes_in_court
        hot_case_keys = hot_keys.cases_in_corrections
        if not hot_case_keys:
            return hot_crime_keys
        top_crimes = (
            filter_to_hot_keys(records.court, "case_id", hot_case_keys)
            .groupBy("linked_crime_id")
            .count()
            .orderBy(F.desc("count"))
            .take(get_max_salt_buckets(records.spark))
        )
        salt_buckets = max(hot_case_keys.values())
        return {
            **hot_crime_keys,
            **{
                crime_id: hot_crime_keys.get(crime_id, 0) + salt_buckets
                for crime_id, _ in top_crimes
            },
        }


def _select_attributes(
    source_columns: Collection[str], derived: Mapping[str, Column], required: set[str]
) -> list:
    """Return the select list for the required source and derived columns."""
    computed = [
        expression.alias(name)
        for name, expression in derived.items()
        if name in required
    ]
    return [name for name in source_columns if name in required] + computed


def _get_person_join_keys(required: set[str], *lookups: _PersonLookup) -> set[str]:
    """Return the join keys needed to look up the required person attributes."""
    return {
        lookup.id_column
        for lookup in lookups
        if required.intersection(lookup.attributes)
    }


def _aggregate_weights(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.drop(WEIGHT).columns).agg(F.sum(WEIGHT).alias(WEIGHT))
