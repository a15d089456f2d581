"""Test adaptive quality rules against SQL and known values, and the classifier on held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casework.llm import duckdb_sql, quality_ranker, queries, sketch
from casework.llm.labels import is_held_out, sample_labels
from casework.llm.quality_rules import compute_text_metrics
from casework.sources.storage import materialize
from casework.sources.tables import read_table, overwrite_table, create_small_df
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_document_records, documents, prose
from tests.made_up import write_tables

LABELS_SCHEMA = "doc_id long, quality int"


def make_symbol_heavy_text(seed):
    return prose(seed).replace(" ", "# ")


def test_verdicts_match_sql(spark, odd_corpus):
    verdicts = queries.quality_rules(spark, odd_corpus)
    assert_matches_sql(verdicts, duckdb_sql.RULE_VERDICTS, odd_corpus)


def test_computes_expected_text_metrics_without_python_udfs(spark, capsys):
    rows = [
        (1, "a <b>\n\n😀é\na <b>\n \n \na <b>\r"),
        (2, "1 2 3 4 5 6 7 8 x 1 2 3 4 5 6 7\n8 9"),
    ]
    metrics = compute_text_metrics(
        documents(spark, [*rows, (3, "a " * 9), (4, "a " * 8)])
    )
    columns = (
        "key.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert collect_sorted_rows(metrics, *columns) == [
        (1, 7, 14, 6, 1, 0),
        (2, 18, 18, 0, 0, 16),
        (3, 9, 9, 0, 0, 9),
        (4, 8, 8, 0, 0, 0),
    ]
    metrics.explain()
    assert "Python" not in capsys.readouterr().out


def test_outlier_thresholds_apply_to_corpus_below_min_group_size(spark, tmp_path):
    # The last two texts are synthetic low-quality documents.
    texts = [*map(prose, range(20)), make_symbol_heavy_text(20), prose(21).upper()]
    tables_dir = write_tables(
        tmp_path, documents=make_document_records(enumerate(texts))
    )
    verdicts = materialize(queries.quality_rules(spark, tables_dir))
    failures = collect_sorted_rows(
        verdicts.where("NOT kept"), "doc_id", "failed_signals"
    )
    assert failures == [(20, "symbols"), (21, "capitals")]
    assert_matches_sql(verdicts, duckdb_sql.RULE_VERDICTS, tables_dir)


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 1_800), np.zeros(200))
    df = create_small_df(
        spark, [(i % 7, value) for i, value in enumerate(values)], "g int, v double"
    )
    levels = {"low": 0.05, "middle": 0.5, "high": 0.99}
    merged = sketch.merge_sketches(sketch.build_sketches(df, ["g"], "v"), [])
    [(count, *estimates)] = collect_sorted_rows(
        sketch.estimate_quantiles(merged, [], levels)
    )
    exact = np.quantile(values, list(levels.values()), method="inverted_cdf")
    assert count == 2_000 and estimates == pytest.approx(
        exact, rel=sketch.RELATIVE_ERROR
    )


def test_classifier_predicts_held_out_labels_without_leakage(spark, tables, tmp_path):
    labels, docs = (read_table(spark, tables, name) for name in ("labels", "documents"))
    scores = materialize(queries.quality_scores(spark, tables))
    assert scores.count() == docs.count()
    assert scores.where(
        "score NOT BETWEEN 0 AND 1 OR predicted != int(score >= 0.3)"
    ).isEmpty()
    labelled_scores = scores.join(labels, "doc_id").where("held_out")
    held_out = np.array(collect_sorted_rows(labelled_scores, "quality", "predicted"))
    assert (held_out[:, 0] == held_out[:, 1]).mean() >= 0.97 > held_out[:, 0].mean()

    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    overwrite_table(
        labels.withColumn("quality", flipped_label), str(tmp_path), "labels"
    )
    overwrite_table(docs.drop("lang", "source"), str(tmp_path), "documents")
    rescored = collect_sorted_rows(
        queries.quality_scores(spark, str(tmp_path)), "doc_id", "score"
    )
    assert np.array(rescored) == pytest.approx(
        np.array(collect_sorted_rows(scores, "doc_id", "score")), abs=1e-3
    )


def test_ranker_learns_from_pairwise_preferences_and_applies_quantile_cutoff(spark):
    rng = random.Random(0)
    docs = documents(spark, [(i, prose(i).replace(" ", "# ", i)) for i in range(100)])
    pairs = [sorted(rng.sample(range(100), 2)) for _ in range(500)]
    weights = quality_ranker.fit_weights(
        materialize(quality_ranker.extract_document_features(docs)),
        create_small_df(
            spark, [*pairs, (None, 1), (1, 999)], "better long, worse long"
        ),
    )
    [cutoff] = quality_ranker.compute_strength_quantiles(docs, weights, [0.4])
    passing_docs = quality_ranker.QualityModel(weights, cutoff).keep_passing(docs)
    ids = [doc_id for (doc_id,) in collect_sorted_rows(passing_docs, "doc_id")]
    assert passing_docs.columns == docs.columns
    assert len(ids) in (60, 61) and ids[:50] == list(range(50)) and ids[-1] < 70


def test_scores_edge_cases_and_passes_all_rows_without_training_pairs(
    spark, odd_corpus
):
    scores = queries.quality_scores(spark, odd_corpus).where("score BETWEEN 0 AND 1")
    input_docs = read_table(spark, odd_corpus, "documents")
    assert_same_rows(scores.select("doc_id"), input_docs.select("doc_id"))
    docs = documents(spark, EDGE_CASE_ROWS)
    model = quality_ranker.fit_quality_model(
        docs, create_small_df(spark, [(2_000, 1)], LABELS_SCHEMA)
    )
    assert_same_rows(model.keep_passing(docs), docs)


def test_label_sample_size_is_bounded(spark):
    labels = spark.range(5_000).selectExpr("id % 2500 AS doc_id", "1 AS good")
    assert sample_labels(labels, ["good"], 100).distinct().count() == 100
