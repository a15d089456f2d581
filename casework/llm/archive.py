"""A content-addressed archive of WARC records: each payload is stored once, keyed by its SHA-256.

The archive consists of two Parquet tables. `headers` holds each record's exact header bytes and
payload `digest`, and `payloads` holds the bytes for each digest. Joining them restores the records.

Digests are computed from the bytes and never taken from a header. They are verified twice: new
payloads with the same digest must be byte-identical, and each payload is rehashed on read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators.frames import is_small
from casework.operators.skew import find_hot_keys, salted_join
from casework.sources.storage import exists, materialize, scratch_scope
from casework.sources.tables import create_empty_df

_SCHEMAS = {
    "headers": "header binary, digest binary",
    "payloads": "digest binary, payload binary",
}


def payload_digest() -> Column:
    """Return the binary SHA-256 digest of `payload`, used as its content address."""
    return F.unhex(F.sha2("payload", 256))


@dataclass(frozen=True)
class ContentArchive:
    """A single-writer archive stored in a folder. A missing folder is treated as empty."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the `headers` or `payloads` table."""
        path = f"{self.folder}/{name}"
        if not exists(self.spark, path):
            return create_empty_df(self.spark, _SCHEMAS[name])
        return self.spark.read.schema(_SCHEMAS[name]).parquet(path)

    def add(self, records: DataFrame) -> None:
        """Append every record's `header`, and any `payload` that is not already stored.

        Duplicate records each keep their header. Null payloads are treated as empty, and other
        columns are ignored. Payloads are written first, so a failed job leaves no orphaned headers
        and can be retried. Payloads are re-read from the input rather than cached.
        """
        records = records.select(
            "header", F.coalesce("payload", F.lit(b"")).alias("payload")
        )
        hashed_records = records.withColumn("digest", payload_digest())
        with scratch_scope(self.spark):
            headers = materialize(hashed_records.select("header", "digest"))
            self._append(
                "payloads", self._new_payloads(hashed_records.drop("header"), headers)
            )
            self._append("headers", headers)

    def records(self, where: Column | None = None) -> DataFrame:
        """Return each record's `header` and `payload`, optionally filtered by a header predicate.

        Reading a payload fails if it is missing or no longer matches its digest.
        """
        headers = (
            self.table("headers")
            if where is None
            else self.table("headers").where(where)
        )
        hot_digests = find_hot_keys(headers.select("digest"), "digest")["digest"]
        # Avoid a broadcast join: payloads can compress 1000x, so their on-disk size is misleading.
        payloads = self.table("payloads").hint("merge")
        joined = salted_join(headers, payloads, "digest", "left", hot_digests)
        digest_matches = payload_digest() == F.col("digest")
        return joined.select(
            "header", _payload_or_raise(digest_matches, "a missing or damaged payload")
        )

    def _new_payloads(self, payloads: DataFrame, headers: DataFrame) -> DataFrame:
        """Return one row per digest that is not already stored.

        If the stored or duplicated digests are small enough to broadcast, only duplicate payloads
        are grouped. Otherwise all are grouped, in one shuffle whose partitioning the join reuses.
        """
        stored_digests = self.table("payloads").select(
            "digest", F.lit(True).alias("is_stored")
        )
        duplicate_digests = materialize(
            headers.groupBy("digest")
            .count()
            .join(stored_digests, "digest", "left")
            .where(F.col("is_stored") | (F.col("count") > 1))
            .select("digest", "is_stored")
        )
        if not is_small(duplicate_digests):
            already_stored = duplicate_digests.where("is_stored").hint("shuffle_hash")
            return _deduplicate_payloads(payloads).join(
                already_stored, "digest", "left_anti"
            )
        unique_payloads = payloads.join(
            F.broadcast(duplicate_digests), "digest", "left_anti"
        )
        duplicate_payloads = payloads.join(
            F.broadcast(duplicate_digests.where("is_stored IS NULL")), "digest", "semi"
        )
        return unique_payloads.unionByName(_deduplicate_payloads(duplicate_payloads))

    def _append(self, name: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.folder}/{name}", mode="append", compression="zstd")


def _deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Return one payload per digest, failing on a hash collision.

    Partial aggregation removes duplicates within each task before the shuffle.
    """
    distinct_payloads = F.collect_set("payload")
    grouped = payloads.groupBy("digest").agg(
        distinct_payloads[0].alias("payload"),
        F.size(distinct_payloads).alias("versions"),
    )
    return grouped.select(
        "digest", _payload_or_raise(F.col("versions") == 1, "two payloads")
    )


def _payload_or_raise(condition: Column, reason: str) -> Column:
    """Return `payload` if `condition` holds, or raise an error with the reason and digest."""
    message = F.concat(
        F.lit(f"the archive has {reason} for "), F.lower(F.hex("digest"))
    )
    return (
        F.when(condition, F.col("payload"))
        .otherwise(F.raise_error(message))
        .alias("payload")
    )
