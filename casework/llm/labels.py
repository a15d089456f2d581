"""Split and sample labelled rows for model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.documents import sanitised_text
from casework.sources.storage import materialize

HOLDOUT_MODULUS = 5
SAMPLE_PARTITIONS = 4


def is_held_out() -> Column:
    """Flag test-set rows: those where the CRC-32 of `doc_id` as a string is divisible by 5."""
    checksum = F.crc32(F.col("doc_id").cast("string"))
    return F.coalesce(checksum % HOLDOUT_MODULUS == 0, F.lit(False))


def bounded_sample(examples: DataFrame, max_examples: int) -> DataFrame:
    """Return at most `max_examples` rows, sampled, partitioned and sorted by row hash.

    The layout is independent of the session's configuration, so a model fitted on it is too.
    """
    row_hash = F.xxhash64(*examples.columns)
    sample = examples.orderBy(row_hash).limit(max_examples)
    return sample.repartition(SAMPLE_PARTITIONS, row_hash).sortWithinPartitions(
        row_hash
    )


def sample_labels(
    labels: DataFrame, label_cols: Sequence[str], max_examples: int
) -> DataFrame:
    """Materialize at most `max_examples` rows of `doc_id` and 0/1 labels, sampled by id hash.

    Rows with a null id or label are dropped. A document that is labelled several times gets a 1
    if any of its labels is positive.
    """
    valid_labels = labels.select("doc_id", *label_cols).dropna()
    # Downsample first so the final limit does not collect `max_examples` rows from every partition.
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(2**53)) / 2**53
    return materialize(
        valid_labels.where(
            hash_fraction
            < 2
            * max_examples
            / max(valid_labels.select("doc_id").distinct().count(), 1)
        )
        .groupBy("doc_id")
        .agg(
            *(
                (F.max(name).cast("double") > 0).cast("int").alias(name)
                for name in label_cols
            )
        )
        .orderBy(hash_fraction, "doc_id")
        .limit(max_examples)
    )


def join_document_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join a bounded sample to `docs` on `doc_id`, adding each matching document's full `text`."""
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return texts.withColumn("text", sanitised_text())
