"""Incremental warehouse updates that preserve existing surrogate keys.

Only the crimes and people affected by new records are rejoined and re-resolved. All other rows are
copied. The updated tables are written to a new folder inside the warehouse and published in a
single commit, so an interrupted update has no effect.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.operators.frames import broadcast_if_small, union_all
from casework.operators.history import matching, narrow_history
from casework.session import concurrently
from casework.sources.records import Records
from casework.sources.storage import materialize, scratch_scope
from casework.warehouse import dimensions, layout
from casework.warehouse.build import StarSchema, write_table, write_warehouse
from casework.warehouse.layout import Dimension
from casework.warehouse.star import StarCases, read_star, warehouse_manifest

log = logging.getLogger(__name__)

KEPT, ADDED, REMOVED = "kept", "added", "removed"


@dataclass(frozen=True)
class UpdateResult:
    """Warehouse tables before and after an update. A mapping is empty if no warehouse existed."""

    before: Mapping[str, DataFrame]
    after: Mapping[str, DataFrame]

    def changes(self, *attributes: str) -> DataFrame:
        """Return the key, `change` type and current attributes of each fact in either snapshot."""
        facts_after = self.after[layout.FACT]
        facts_before = self.before.get(layout.FACT, facts_after.limit(0))
        existing_keys = facts_before.select(
            layout.FACT_KEY, F.lit(KEPT).alias("change")
        )
        current = facts_after.join(existing_keys, layout.FACT_KEY, "left").fillna(
            ADDED, ["change"]
        )
        removed = facts_before.join(facts_after, layout.FACT_KEY, "anti").withColumn(
            "change", F.lit(REMOVED)
        )
        cases = StarCases({**self.after, layout.FACT: current.unionByName(removed)})
        return cases.rows(layout.FACT_KEY, "change", *attributes)

    def counts(self) -> dict[str, int]:
        """Count the kept, added and removed fact rows."""
        change_counts = (
            self.changes().groupBy("change").count().collect() if self.after else []
        )
        return dict.fromkeys((KEPT, ADDED, REMOVED), 0) | dict(change_counts)


def update_warehouse(
    records: Records, new_records: Records, warehouse: str
) -> UpdateResult:
    """Merge `new_records` into the warehouse, or run a full build if none exists.

    `records` must include `new_records`. Passing already loaded records as new is safe and only
    adds processing cost.
    """
    spark = records.spark
    manifest = warehouse_manifest(spark, warehouse)
    existing_tables = read_star(spark, warehouse)
    if not existing_tables:
        write_warehouse(records, warehouse)
    elif missing := [name for name in layout.TABLES if name not in existing_tables]:
        raise FileNotFoundError(f"{warehouse} lacks {', '.join(missing)}")
    else:
        folder = f"updates/{manifest.next_name()}"
        with scratch_scope(spark):
            _write_update(
                records, new_records, existing_tables, f"{warehouse}/{folder}"
            )
        manifest.commit({"tables": [folder]})
        log.info("the tables of %s are now in %s", warehouse, folder)
    return UpdateResult(existing_tables, read_star(spark, warehouse))


def _write_update(
    records: Records,
    new_records: Records,
    existing_tables: Mapping[str, DataFrame],
    folder: str,
) -> None:
    crime_ids = materialize(_get_affected_crimes(records, new_records))
    unaffected_facts = existing_tables[layout.FACT].join(
        broadcast_if_small(crime_ids), "crime_id", "left_anti"
    )
    has_measures = any(
        name in unaffected_facts.columns for name in layout.SENTENCE_MEASURES
    )
    star = StarSchema.of(
        _filter_records_by_crimes(records, crime_ids),
        has_measures,
        {**existing_tables, layout.FACT: unaffected_facts},
    )

    def build_updated_table(name: str) -> DataFrame:
        if name == layout.FACT:
            return star.fact().unionByName(unaffected_facts)
        dimension = layout.DIMENSIONS_BY_NAME[name]
        if dimension in layout.NUMBERED_DIMENSIONS:
            return star.table(name)
        if dimension is layout.GEOLOCATION:
            upserts = materialize(star.table(name))
        else:
            members = dimensions.get_dimension_members(
                _get_affected_person_records(records, new_records, star, dimension),
                dimension,
            )
            upserts = materialize(
                dimensions.add_surrogate_key(members, dimension, star.hashed_keys[name])
            )
        upsert_keys = broadcast_if_small(upserts.select(dimension.key))
        return upserts.unionByName(
            existing_tables[name].join(upsert_keys, dimension.key, "left_anti")
        )

    concurrently(
        new_records.spark,
        lambda name: write_table(build_updated_table(name), folder, name),
        layout.TABLES,
    )


def _get_affected_crimes(records: Records, new_records: Records) -> DataFrame:
    """Return the ids of crimes linked to a new police, court or corrections record."""
    affected_cases = matching(
        records.court, _ids(new_records.corrections, "linked_case_id", "case_id")
    )
    court_crime_ids = [
        _ids(court, "linked_crime_id", "crime_id")
        for court in (new_records.court, affected_cases)
    ]
    return union_all(
        [new_records.police.select("crime_id"), *court_crime_ids]
    ).distinct()


def _filter_records_by_crimes(records: Records, crime_ids: DataFrame) -> Records:
    """Return all existing and new records for the given crimes."""
    police = matching(records.police.drop("narrative"), crime_ids)
    court = matching(records.court, crime_ids.toDF("linked_crime_id"))
    police, court = concurrently(records.spark, materialize, (police, court))
    corrections = matching(
        records.corrections, _ids(court, "case_id", "linked_case_id")
    )
    return Records(police, court, materialize(corrections))


def _get_affected_person_records(
    records: Records, new_records: Records, star: StarSchema, dimension: Dimension
) -> Records:
    """Return the records needed to fully re-resolve the affected members of a person dimension."""
    [id_column] = dimension.natural_key
    if dimension is layout.OFFICER:
        return replace(
            records,
            police=matching(records.police, new_records.police.select(id_column)),
        )
    if dimension is layout.JUDGE:
        return replace(
            records, court=matching(records.court, new_records.court.select(id_column))
        )
    person_ids = star.cases.select(id_column)
    if dimension is layout.VICTIM:
        police = materialize(matching(records.police.drop("narrative"), person_ids))
        court = narrow_history(
            records.court, _ids(police, "crime_id", "linked_crime_id")
        )
        return replace(records, police=police, court=court)
    person_ids = person_ids.unionByName(new_records.corrections.select(id_column))
    court = materialize(matching(records.court, person_ids))
    police = narrow_history(records.police, _ids(court, "linked_crime_id", "crime_id"))
    return Records(police, court, matching(records.corrections, person_ids))


def _ids(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.select(F.col(column).alias(alias))
