"""Five-stage pipeline that turns raw documents into training sequences.

Each stage consumes the previous stage's output. Outputs are checkpointed as Parquet in shared
storage, so losing an executor only reruns that executor's tasks. Every stage except the last
preserves its input columns.

See each stage's operator for how it handles null and empty texts, null ids, duplicate rows, extra
columns and empty tables.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.decontamination import drop_contaminated
from casework.llm.documents import unique_column_name
from casework.llm.packing import assemble_sequences
from casework.llm.queries import pack_production_sequences, train_quality_model
from casework.llm.secret_examples import generate_synthetic_findings
from casework.llm.secret_scan import SecretForest, mask_secrets
from casework.llm.simhash import drop_near_duplicates
from casework.operators.frames import repartition_small_scan
from casework.session import build_session
from casework.sources.storage import create_scratch_folder
from casework.sources.tables import read_table, read_or_materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`.

    Null texts are scored as empty strings, and duplicate rows are kept or dropped together. All
    rows are kept unless the labels include both classes.
    """
    return train_quality_model(spark, sf_dir).keep_passing(repartition_small_scan(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate cluster to a single row with the smallest id.

    Texts with no words form one cluster.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Keep texts with no words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping rows, updating `n_chars` where the text changes."""
    original_column = unique_column_name(docs, "original")
    forest = SecretForest.fit(generate_synthetic_findings(spark))
    masked = mask_secrets(
        docs.withColumn(original_column, F.col("text")), forest, path="source"
    )
    n_chars = F.when(F.col("text") != F.col(original_column), F.length("text"))
    return masked.withColumn("n_chars", n_chars.otherwise(F.col("n_chars"))).drop(
        original_column
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence."""
    return pack_production_sequences(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("secret_scan", mask_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, results: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    If `results` is given, stage outputs are checkpointed there and a failed run resumes after its
    last completed stage. Use a new folder when the input tables change.
    """
    docs = read_table(spark, sf_dir, "documents")
    results = results or create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = read_or_materialize(
            spark, f"{results}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    """Write the training sequences of a folder's documents."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new Parquet table to write, one row per sequence"
    )
    parser.add_argument(
        "--state", help="folder for the stages' results, to resume a run from"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    assemble_sequences(run(spark, args.tables, args.state)).write.parquet(args.output)


if __name__ == "__main__":
    main()
