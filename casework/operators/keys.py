"""Surrogate keys that are computed from the natural key instead of looked up."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.operators.skew import lookup_join
from casework.sources.storage import materialize


@dataclass(frozen=True)
class HashedSurrogateKey:
    """Assigns a unique surrogate key to each distinct natural key in a source DataFrame.

    A dimension and its fact table compute the same key, so the fact table is never shuffled for a
    join with a large dimension, and keys remain stable as the data grows.

    The key is a non-negative hash. Collisions do occur with billions of values, so one aggregation
    detects them by comparing a second, independent hash. The few colliding values fall back to
    that second hash, in a negative range reserved for them.
    """

    name: str
    first: Column
    second: Column
    collisions: DataFrame | None

    @classmethod
    def of(
        cls,
        source_df: DataFrame,
        columns: Sequence[str],
        name: str,
        is_known: Column | None = None,
        bits: int = 63,
    ) -> HashedSurrogateKey:
        """Build the surrogate key `name`, which is null for rows that do not satisfy `is_known`.

        On a collision, source rows that already have a key in the `name` column retain it.
        """
        primary_hash = F.xxhash64(*columns).bitwiseAND((1 << bits) - 1)
        primary_hash = (
            primary_hash if is_known is None else F.when(is_known, primary_hash)
        )
        fallback_hash = F.xxhash64(F.lit("second"), *columns).bitwiseOR(-(1 << 63))
        existing_key = (
            F.col(name) if name in source_df.columns else F.lit(None).cast("long")
        )
        collisions = (
            source_df.groupBy(
                F.when(existing_key >= 0, existing_key)
                .otherwise(primary_hash)
                .alias("_hash")
            )
            .agg(
                (F.min(fallback_hash) != F.max(fallback_hash)).alias("is_shared"),
                F.max(F.when(existing_key >= 0, fallback_hash)).alias("_holder"),
            )
            .where(F.col("is_shared") & F.isnotnull("_hash"))
            .select("_hash", F.coalesce("_holder", F.lit(0)).alias("_holder"))
        )
        return cls(
            name,
            primary_hash,
            fallback_hash,
            None if collisions.isEmpty() else materialize(collisions),
        )

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the surrogate key to `df`, whose natural keys must exist in the source DataFrame."""
        if self.collisions is None:
            return df.withColumn(self.name, self.first)
        joined = lookup_join(
            df.withColumn("_hash", self.first), self.collisions, "_hash"
        )
        key = F.when(F.col("_holder") != self.second, self.second).otherwise(self.first)
        return joined.withColumn(self.name, key).drop("_hash", "_holder")
