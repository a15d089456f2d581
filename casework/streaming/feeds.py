"""Message schemas, cleaning expressions and blocking validation rules for the three feeds.

Cleaning reads the parsed `message` struct. Rules read the cleaned columns and are true on a
violation. Depending on the feed, `event_date` is the crime, verdict or imprisonment start date.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from casework.functions.dates import (
    duration_in_months,
    parse_date,
    parse_instant,
    parse_utc_time,
    utc_date,
)
from casework.functions.identity import canonical_national_id, completed_years
from casework.functions.text import (
    is_full_match,
    is_one_of,
    coalesce_unknown,
    trim_to_null,
)
from casework.sources.records import (
    CORRECTIONS_RECORDS,
    COURT_RECORDS,
    POLICE_RECORDS,
    RecordTableSpec,
)

# Allowed values, as agreed with the source systems.
CRIME_TYPES = (
    "Theft",
    "Burglary",
    "Assault",
    "Fraud",
    "Drug Possession",
    "Robbery",
    "Vandalism",
    "Cybercrime",
    "DUI",
    "Homicide",
    "Money Laundering",
    "Bribery",
    "Smuggling",
)
CASE_STATUSES = ("Closed", "Under Appeal")
VERDICTS = (
    "Guilty - Custodial",
    "Guilty - Fine Only",
    "Guilty - Probation",
    "Not Guilty",
    "Case Dismissed",
)
RELEASE_REASONS = (
    "Served Full Term",
    "Released on Bail",
    "Early Parole",
    "Pardoned",
    "Sentence Commuted",
    "Escaped (Recaptured)",
)

# Regex patterns for source system IDs.
CRIME_ID_PATTERN = "CR-[0-9A-F]{32}"
CASE_ID_PATTERN = "CASE-[0-9A-F]{32}"
RECORD_ID_PATTERN = "COR-[0-9A-F]{32}"

# Date formats used by the source systems.
POLICE_BIRTH_DATE_FORMAT = "yyyy-MM-dd"
COURT_BIRTH_DATE_FORMAT = "dd/MM/yyyy"
VERDICT_DATE_FORMATS = ("MM/dd/yyyy", "dd-MMM-yyyy")
PRISON_DATE_FORMATS = ("dd.MM.yyyy", "yyyy-MM-dd")


@dataclass(frozen=True, eq=False)
class ForeignKey:
    """A column that must reference a `parent` feed record, also matching `same_person` if set."""

    column: str
    parent: FeedSpec
    same_person: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column, self.same_person) if self.same_person else (self.column,)


@dataclass(frozen=True, eq=False)
class FeedSpec:
    """The schema, keys, cleaning expressions and validation rules of one feed."""

    records: RecordTableSpec
    key: str
    schema: str
    cleaning: Callable[[], dict[str, Column]]
    rules: Callable[[], dict[str, Column]]
    person: str
    link: ForeignKey | None = None
    value_lists: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.records.sender

    @cached_property
    def rule_names(self) -> tuple[str, ...]:
        return tuple(self.rules())

    @cached_property
    def record_columns(self) -> tuple[str, ...]:
        """The columns of an accepted row."""
        return (
            self.key,
            "line_id",
            *[name for name in self.cleaning() if name != self.key],
        )

    @property
    def person_id(self) -> str:
        """The name of the victim's or defendant's national ID column."""
        return f"{self.person}_national_id"

    @property
    def id_columns(self) -> tuple[str, ...]:
        """The record columns that later lines are validated against."""
        return (self.key, self.person_id, "ingested_at")

    def linked_id(self) -> Column:
        """Return the foreign key column, or a null literal if the feed has no parent."""
        return F.col(self.link.column) if self.link else F.lit(None).cast("string")


def _clean_text_fields(
    struct_path: str, *field_names: str, prefix: str = ""
) -> dict[str, Column]:
    """Return a struct's trimmed text fields, with blanks as null, keyed by prefixed field name."""
    return {
        prefix + name: trim_to_null(f"{struct_path}.{name}") for name in field_names
    }


def _person_columns(role: str, birth_date: Column | None = None) -> dict[str, Column]:
    """Return the victim's or defendant's ID and name, plus demographics if given `birth_date`."""
    struct_path = f"message.{role}"
    columns = {
        f"{role}_national_id": canonical_national_id(f"{struct_path}.national_id"),
        **_clean_text_fields(struct_path, "full_name", prefix=f"{role}_"),
    }
    if birth_date is None:
        return columns
    return {
        **columns,
        f"{role}_date_of_birth": birth_date,
        f"{role}_age": F.col(f"{struct_path}.age"),
        **_clean_text_fields(struct_path, "gender", "nationality", prefix=f"{role}_"),
    }


def _age_mismatch(role: str) -> Column:
    return F.col(f"{role}_age") != completed_years(
        f"{role}_date_of_birth", "event_date"
    )


def _get_police_cleaned_columns() -> dict[str, Column]:
    crime_timestamp = parse_utc_time("message.crime_date")
    return {
        **_clean_text_fields("message", "crime_id", "source_system", "crime_type"),
        "crime_timestamp": crime_timestamp,
        "event_date": utc_date(crime_timestamp),
        "country": trim_to_null("message.location.country"),
        "city": coalesce_unknown(trim_to_null("message.location.city")),
        "latitude": F.col("message.location.latitude"),
        "longitude": F.col("message.location.longitude"),
        **_clean_text_fields(
            "message.arresting_officer", "officer_id", "officer_name", "badge_number"
        ),
        **_person_columns(
            "victim",
            parse_date("message.victim.date_of_birth", POLICE_BIRTH_DATE_FORMAT),
        ),
        "narrative": trim_to_null("message.narrative"),
        "ingested_at": parse_instant("message._ingested_at"),
    }


def _get_police_validation_rules() -> dict[str, Column]:
    return {
        "crime_id_invalid": ~is_full_match("crime_id", CRIME_ID_PATTERN),
        "crime_type_invalid": ~is_one_of("crime_type", CRIME_TYPES),
        "crime_date_invalid": F.isnull("event_date"),
        "victim_national_id_invalid": F.isnull("victim_national_id"),
        "victim_dob_invalid": F.isnull("victim_date_of_birth"),
        "age_mismatch": _age_mismatch("victim"),
    }


POLICE = FeedSpec(
    records=POLICE_RECORDS,
    key="crime_id",
    schema="""
        source_system string, crime_id string, crime_type string, crime_date string,
        location struct<country:string, city:string, latitude:double, longitude:double>,
        arresting_officer struct<officer_id:string, officer_name:string, badge_number:string>,
        victim struct<national_id:string, full_name:string, date_of_birth:string, age:int,
                      gender:string, nationality:string>,
        narrative string, _data_quality_flag string, _ingested_at string
    """,
    cleaning=_get_police_cleaned_columns,
    rules=_get_police_validation_rules,
    person="victim",
    value_lists={"crime_type": CRIME_TYPES},
)


def _get_court_cleaned_columns() -> dict[str, Column]:
    return {
        **_clean_text_fields(
            "message", "case_id", "linked_crime_id", "source_system", "crime_type"
        ),
        **_clean_text_fields("message", "case_status", "verdict"),
        "event_date": parse_date(F.trim("message.verdict_date"), *VERDICT_DATE_FORMATS),
        **_clean_text_fields("message.judge", "judge_id", "judge_name", "judge_gender"),
        "years_of_experience": F.col("message.judge.years_of_experience"),
        "court_name": trim_to_null("message.judge.court_name"),
        "bail_amount": F.col("message.bail_amount"),
        "fine_amount": F.col("message.fine_amount"),
        **_clean_text_fields("message", "sentence_type", "sentence_unit"),
        "sentence_duration": F.col("message.sentence_duration"),
        "sentence_duration_months": duration_in_months(
            "message.sentence_duration", "message.sentence_unit"
        ),
        **_person_columns(
            "defendant",
            parse_date(
                F.trim("message.defendant.date_of_birth"), COURT_BIRTH_DATE_FORMAT
            ),
        ),
        "ingested_at": parse_instant("message._ingested_at"),
    }


def _get_court_validation_rules() -> dict[str, Column]:
    return {
        "case_id_invalid": ~is_full_match("case_id", CASE_ID_PATTERN),
        "linked_crime_id_invalid": ~is_full_match("linked_crime_id", CRIME_ID_PATTERN),
        "case_status_invalid": ~is_one_of("case_status", CASE_STATUSES),
        "defendant_id_invalid": F.isnull("defendant_national_id"),
        "negative_bail": F.col("bail_amount") < 0,
        "negative_fine": F.col("fine_amount") < 0,
        "verdict_date_invalid": F.isnull("event_date"),
        "age_mismatch": _age_mismatch("defendant"),
    }


COURT = FeedSpec(
    records=COURT_RECORDS,
    key="case_id",
    schema="""
        source_system string, case_id string, linked_crime_id string, crime_type string,
        case_status string, verdict string, verdict_date string,
        judge struct<judge_id:string, judge_name:string, judge_gender:string,
                     years_of_experience:int, court_name:string>,
        bail_amount double, fine_amount double,
        sentence_type string, sentence_duration int, sentence_unit string,
        defendant struct<national_id:string, full_name:string, date_of_birth:string, age:int,
                         gender:string, nationality:string>,
        _ingested_at string
    """,
    cleaning=_get_court_cleaned_columns,
    rules=_get_court_validation_rules,
    person="defendant",
    link=ForeignKey("linked_crime_id", POLICE),
    value_lists={"verdict": VERDICTS, "crime_type": CRIME_TYPES},
)


def _get_corrections_cleaned_columns() -> dict[str, Column]:
    release_date = parse_date(F.trim("message.release_date"), *PRISON_DATE_FORMATS)
    return {
        **_clean_text_fields("message", "record_id", "linked_case_id", "source_system"),
        **_person_columns("defendant"),
        "prison_name": trim_to_null("message.prison_name"),
        "event_date": parse_date(
            F.trim("message.imprisonment_start_date"), *PRISON_DATE_FORMATS
        ),
        "release_date": release_date,
        "release_reason": trim_to_null("message.release_reason"),
        "release_status": F.when(release_date.isNull(), "Still Imprisoned").otherwise(
            "Released"
        ),
        "ingested_at": parse_instant("message._ingested_at"),
    }


def _get_corrections_validation_rules() -> dict[str, Column]:
    return {
        "record_id_invalid": ~is_full_match("record_id", RECORD_ID_PATTERN),
        "linked_case_id_invalid": ~is_full_match("linked_case_id", CASE_ID_PATTERN),
        "defendant_id_invalid": F.isnull("defendant_national_id"),
        "start_date_invalid": F.isnull("event_date"),
        "release_date_invalid": trim_to_null("message.release_date").isNotNull()
        & F.isnull("release_date"),
        "release_before_start": F.col("release_date") < F.col("event_date"),
    }


CORRECTIONS = FeedSpec(
    records=CORRECTIONS_RECORDS,
    key="record_id",
    schema="""
        source_system string, record_id string, linked_case_id string,
        defendant struct<national_id:string, full_name:string>,
        prison_name string, imprisonment_start_date string, release_date string,
        release_reason string, _ingested_at string
    """,
    cleaning=_get_corrections_cleaned_columns,
    rules=_get_corrections_validation_rules,
    person="defendant",
    link=ForeignKey("linked_case_id", COURT, same_person="defendant_national_id"),
    value_lists={"release_reason": RELEASE_REASONS},
)

# In dependency order: parents before children.
FEEDS = (POLICE, COURT, CORRECTIONS)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
