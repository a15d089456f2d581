"""Read the stored police, court and corrections records and conform them to standard schemas."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators.frames import require_columns, union_all
from casework.operators.skew import (
    HotKeys,
    find_fan_out_keys,
    find_hot_keys,
    merge_hot_keys,
)
from casework.session import concurrently
from casework.sources.tables import create_empty_df, read_optional_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RecordTableSpec:
    """The schema of one source system's table and the mapping from its gold-layer column names."""

    sender: str
    required: Mapping[str, str]
    optional: Mapping[str, str]
    gold_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return f"{self.sender}_records"

    @property
    def columns(self) -> dict[str, str]:
        return {**self.required, **self.optional}

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        return create_empty_df(spark, ", ".join(map(" ".join, self.columns.items())))

    def conform(self, df: DataFrame) -> DataFrame:
        """Rename and cast to the declared schema; fail on missing required or duplicate columns."""
        input_cols = df.columns
        renames = {
            old: new
            for old, new in self.gold_names.items()
            if old in input_cols and new not in input_cols
        }
        if renames:
            df = df.withColumnsRenamed(renames)
        require_columns(df, self.required, self.name)
        input_types = dict(df.dtypes)
        return df.select(
            *[
                (
                    name
                    if input_types[name] == dtype
                    else F.col(name).try_cast(dtype).alias(name)
                )
                for name, dtype in self.columns.items()
                if name in input_types
            ]
        )

    def read_optional(
        self,
        spark: SparkSession,
        records_path: str | None,
        streamed_df: DataFrame | None = None,
    ) -> DataFrame | None:
        """Union the table under `records_path` with `streamed_df`; return None if neither exists."""
        source_dfs = [
            (
                read_optional_table(spark, records_path, self.name)
                if records_path
                else None
            ),
            streamed_df,
        ]
        conformed_dfs = [self.conform(df) for df in source_dfs if df is not None]
        return union_all(conformed_dfs) if conformed_dfs else None

    def read(
        self,
        spark: SparkSession,
        records_path: str | None,
        streamed_df: DataFrame | None = None,
    ) -> DataFrame:
        """Like `read_optional`, but raise FileNotFoundError if the table is missing."""
        df = self.read_optional(spark, records_path, streamed_df)
        if df is None:
            raise FileNotFoundError(
                f"no {self.sender} records in {records_path or 'the lake'}"
            )
        return df

    def read_or_empty(self, spark: SparkSession, records_path: str | None) -> DataFrame:
        """Read the stored table, or return an empty DataFrame if it is missing."""
        df = self.read_optional(spark, records_path)
        return self.empty(spark) if df is None else df


POLICE_RECORDS = RecordTableSpec(
    sender="police",
    required={
        "crime_id": "string",
        "source_system": "string",
        "crime_type": "string",
        "crime_date": "date",
        "country": "string",
        "city": "string",
        "latitude": "double",
        "longitude": "double",
        "officer_id": "string",
        "officer_name": "string",
        "badge_number": "string",
        "victim_national_id": "string",
        "victim_full_name": "string",
        "victim_date_of_birth": "date",
        "victim_age": "int",
        "victim_gender": "string",
        "victim_nationality": "string",
        "ingested_at": "timestamp",
    },
    optional={"narrative": "string"},
    gold_names={"event_date": "crime_date"},
)

COURT_RECORDS = RecordTableSpec(
    sender="court",
    required={
        "case_id": "string",
        "linked_crime_id": "string",
        "source_system": "string",
        "crime_type": "string",
        "verdict": "string",
        "verdict_date": "date",
        "judge_id": "string",
        "judge_name": "string",
        "judge_gender": "string",
        "judge_experience": "int",
        "court_name": "string",
        "sentence_type": "string",
        "defendant_national_id": "string",
        "defendant_name": "string",
        "defendant_date_of_birth": "date",
        "defendant_age": "int",
        "ingested_at": "timestamp",
    },
    optional={
        "case_status": "string",
        "bail_amount": "double",
        "fine_amount": "double",
        "sentence_duration": "int",
        "sentence_unit": "string",
        "defendant_gender": "string",
        "defendant_nationality": "string",
    },
    gold_names={
        "event_date": "verdict_date",
        "years_of_experience": "judge_experience",
        "defendant_full_name": "defendant_name",
    },
)

CORRECTIONS_RECORDS = RecordTableSpec(
    sender="corrections",
    required={
        "record_id": "string",
        "linked_case_id": "string",
        "defendant_national_id": "string",
        "defendant_full_name": "string",
        "imprisonment_start_date": "date",
        "release_date": "date",
        "release_reason": "string",
        "ingested_at": "timestamp",
    },
    optional={"source_system": "string", "prison_name": "string"},
    gold_names={"event_date": "imprisonment_start_date"},
)


@dataclass(frozen=True)
class HotJoinKeys:
    """Skewed join key values in each table, with too many rows for a single task."""

    crimes_in_police: HotKeys
    crimes_in_court: HotKeys
    cases_in_court: HotKeys
    cases_in_corrections: HotKeys

    @property
    def multiply(self) -> bool:
        """Whether any key is hot on both sides of its join."""
        shared_crime_keys = self.crimes_in_police.keys() & self.crimes_in_court.keys()
        return bool(
            shared_crime_keys
            or self.cases_in_court.keys() & self.cases_in_corrections.keys()
        )


@dataclass(frozen=True, eq=False)
class Records:
    """The three conformed tables. Hot join keys are detected lazily on first use and cached."""

    police: DataFrame
    court: DataFrame
    corrections: DataFrame

    @classmethod
    def of(
        cls,
        police_df: DataFrame,
        court_df: DataFrame,
        corrections_df: DataFrame | None = None,
    ) -> Records:
        """Build conformed records from DataFrames. Corrections default to an empty table."""
        if corrections_df is None:
            corrections_df = CORRECTIONS_RECORDS.empty(police_df.sparkSession)
        return cls(
            POLICE_RECORDS.conform(police_df),
            COURT_RECORDS.conform(court_df),
            CORRECTIONS_RECORDS.conform(corrections_df),
        )

    @property
    def spark(self) -> SparkSession:
        return self.police.sparkSession

    def where(self, condition: Column) -> Records:
        """Filter all three tables by the same condition, e.g. on the ingestion timestamp."""
        tables = (self.police, self.court, self.corrections)
        return Records(*[table.where(condition) for table in tables])

    @cached_property
    def hot_or_multiplying(self) -> HotJoinKeys:
        """The `hot` keys, plus keys whose many-to-many join fan-out would overload one task."""
        crime_fan_out_keys, case_fan_out_keys = find_fan_out_keys(
            (self.police.select("crime_id"), self.court.select("linked_crime_id")),
            (self.court.select("case_id"), self.corrections.select("linked_case_id")),
        )
        return HotJoinKeys(
            merge_hot_keys(self.hot.crimes_in_police, crime_fan_out_keys),
            merge_hot_keys(self.hot.crimes_in_court, crime_fan_out_keys),
            merge_hot_keys(self.hot.cases_in_court, case_fan_out_keys),
            merge_hot_keys(self.hot.cases_in_corrections, case_fan_out_keys),
        )

    @cached_property
    def hot(self) -> HotJoinKeys:
        join_inputs = [
            (self.police, "crime_id"),
            (self.court, "linked_crime_id", "case_id"),
            (self.corrections, "linked_case_id"),
        ]
        hot_keys_per_table = concurrently(
            self.spark, lambda args: find_hot_keys(*args), join_inputs
        )
        return HotJoinKeys(
            *[
                keys
                for keys_by_col in hot_keys_per_table
                for keys in keys_by_col.values()
            ]
        )


def read_records(
    spark: SparkSession,
    records_path: str | None,
    streamed_dfs: Mapping[str, DataFrame | None] | None = None,
) -> Records:
    """Read the stored records and union each source's gold rows from `streamed_dfs`, if any.

    Police and court records are required; a missing corrections table is treated as empty.
    """

    def read_source(spec: RecordTableSpec) -> DataFrame | None:
        reader = spec.read_optional if spec is CORRECTIONS_RECORDS else spec.read
        return reader(spark, records_path, (streamed_dfs or {}).get(spec.sender))

    police_df, court_df, corrections_df = concurrently(
        spark, read_source, (POLICE_RECORDS, COURT_RECORDS, CORRECTIONS_RECORDS)
    )
    if corrections_df is None:
        log.warning("there are no corrections records; going on without them")
        corrections_df = CORRECTIONS_RECORDS.empty(spark)
    return Records(police_df, court_df, corrections_df)
