"""Corpus operators with production settings, exposed as functions of a session and a data folder.

A cache, archive or index without an explicit folder lasts for the lifetime of the application.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm import licence_texts, licences, toxicity, warc
from casework.llm.archive import ContentArchive
from casework.llm.decontamination import measure_contamination
from casework.llm.labels import is_held_out
from casework.llm.packing import pack_documents
from casework.llm.positional_index import build_index
from casework.llm.quality_ranker import QualityModel, fit_quality_model
from casework.llm.quality_rules import evaluate_quality_rules
from casework.llm.secret_examples import generate_synthetic_findings
from casework.llm.secret_scan import SecretForest, find_secrets
from casework.llm.simhash import find_near_duplicate_groups
from casework.llm.token_counts import count_tokens
from casework.llm.tokenizer import TokenizerFile
from casework.operators.frames import repartition_small_scan
from casework.sources.storage import create_scratch_folder, scratch_scope
from casework.sources.tables import read_table, read_or_materialize

TOKENIZER_FILENAME = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def load_default_tokenizer(folder: str | None = None) -> TokenizerFile:
    """Load the production tokenizer from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return TokenizerFile.read(
        Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)
    )


def _load_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, folder, "documents"))


def _load_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(~is_held_out())


def token_counts(
    spark: SparkSession, folder: str, cache: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the sequence length."""
    cache = cache or create_scratch_folder(spark, "token-counts")
    counts = count_tokens(
        _load_documents(spark, folder), load_default_tokenizer(), cache
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence family, its probability and whether a template confirms it."""
    model = licences.fit_licence_model(licence_texts.generate_synthetic_examples(spark))
    templates = licence_texts.build_standard_templates(spark)
    notices = licences.find_notices(_load_documents(spark, folder), model, templates)
    return licences.summarise_document_licences(
        read_table(spark, folder, "documents"), notices
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(_load_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return every candidate secret and its prediction. Values are reported only as digests."""
    forest = SecretForest.fit(generate_synthetic_findings(spark))
    return find_secrets(_load_documents(spark, folder), forest, path="source").select(
        "doc_id",
        "start",
        F.length("value").cast("long").alias("length"),
        F.sha2("value", 256).alias("value_sha256"),
        "probability",
        "is_secret",
    )


def warc_round_trip(
    spark: SparkSession, folder: str, archive_folder: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, ingest them into an archive and describe its records."""
    archive = ContentArchive(
        spark, archive_folder or create_scratch_folder(spark, "archive")
    )
    with scratch_scope(spark):
        warc_folder = f"{create_scratch_folder(spark, 'warc')}/files"
        warc.write_warc(
            warc.build_page_records(read_table(spark, folder, "pages")), warc_folder
        )
        archive.add(warc.read_warc(spark, warc_folder))
    return warc.describe_pages(archive.records())


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and rule results, using IQR bounds per language and source."""
    return evaluate_quality_rules(_load_documents(spark, folder))


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on the documents in `folder`, excluding held-out labels."""
    return fit_quality_model(
        _load_documents(spark, folder), _load_training_labels(spark, folder)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scored = train_quality_model(spark, folder).score_documents(
        _load_documents(spark, folder)
    )
    predicted = F.col("passes").cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity prediction and the classifier chain's probabilities.

    The labels only indicate whether a text is toxic, so the earlier categories in the chain use
    keyword-based weak labels.
    """
    docs = _load_documents(spark, folder)
    examples = toxicity.build_labelled_examples(
        docs, _load_training_labels(spark, folder), ["toxic"]
    )
    chain = toxicity.fit_classifier_chain(
        toxicity.add_weak_labels(examples, "toxic"),
        [*toxicity.CATEGORY_KEYWORDS, "toxic"],
    )
    return chain.score_documents(docs).select(
        "doc_id",
        (F.col("toxic_probability") >= 0.5).alias("is_toxic"),
        F.col("toxic_probability").alias("score"),
        *(f"{category}_probability" for category in toxicity.CATEGORY_KEYWORDS),
        is_held_out().alias("held_out"),
    )


def benchmark_contamination(
    spark: SparkSession, folder: str, index_folder: str | None = None
) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarise matching items."""
    index_folder = index_folder or create_scratch_folder(spark, "index")
    index = read_or_materialize(
        spark, index_folder, lambda: build_index(_load_documents(spark, folder))
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_contamination(index, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def pack_production_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into production sequences; return each chunk's position, `ids` and checksum."""
    packed = pack_documents(
        docs, load_default_tokenizer(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return pack_production_sequences(_load_documents(spark, folder)).drop("ids")
