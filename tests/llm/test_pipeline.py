"""Test the five-stage pipeline end to end, and every query on empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from casework.llm import queries
from casework.llm.secret_scan import MASK
from casework.sources.storage import materialize
from casework.sources.tables import read_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def test_applies_each_stage_and_preserves_clean_documents(spark, tables):
    labels = read_table(spark, tables, "labels")
    labelled_docs = read_table(spark, tables, "documents").join(labels, "doc_id")
    clean_docs = labelled_docs.join(
        queries.benchmark_contamination(spark, tables), "doc_id"
    ).where(
        "quality = 1 AND n_words > 300 AND NOT contaminated AND text NOT LIKE '%token%'"
    )
    texts = [text for _, text in collect_sorted_rows(clean_docs, "doc_id", "text")[:4]]
    [(benchmark_text,)] = collect_sorted_rows(
        read_table(spark, tables, "benchmark").agg(F.min("text"))
    )
    # The token below is a dummy value, not a real credential.
    secret_template = texts[3] + ' token = "{}"'
    rows = [
        (1, texts[0]),
        (2, texts[1].replace(" ", "### ")),
        (3, texts[0].replace("\n", " \n")),
        (4, f"{texts[2]} {benchmark_text}"),
        (5, secret_template.format("3f9a0c7be1d24856af03c9e7712b5d60c48e1a9f")),
    ]
    docs = documents(spark, [*rows, rows[0], *EDGE_CASE_ROWS])
    columns, doc_ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage_input, docs = docs, materialize(stage(spark, docs, tables))
        doc_ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs.where("doc_id < 10"), "doc_id"
                )
            ]
        )

    assert doc_ids_by_stage[:4] == [[1, 1, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5]]
    masked_text = secret_template.format(MASK)
    assert collect_sorted_rows(
        stage_input.where("doc_id < 10"), "doc_id", "text", "n_chars"
    ) == [
        (1, texts[0], len(texts[0])),
        (5, masked_text, len(masked_text)),
    ]
    assert collect_sorted_rows(
        docs.where("piece = 0"), "doc_id"
    ) == collect_sorted_rows(stage_input, "doc_id")


def test_run_packs_filtered_documents_exactly_once(spark, odd_corpus):
    packed = corpus_pipeline.run(spark, odd_corpus)
    ids = collect_sorted_rows(packed.where("piece = 0 AND doc_id < 200"), "doc_id")
    assert 120 < len(set(ids)) == len(ids) < 180


def test_failed_run_resumes_after_last_completed_stage(
    spark, odd_corpus, tmp_path, monkeypatch
):
    stage_calls = []

    def filter_stage(spark, docs, tables_dir):
        stage_calls.append("first")
        return docs.where("doc_id >= 3000")

    def fail_once_stage(spark, docs, tables_dir):
        stage_calls.append("second")
        is_retry = F.lit(stage_calls.count("second") > 1)
        return docs.select(
            F.when(is_retry, F.col("doc_id")).otherwise(F.raise_error("outage"))
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", filter_stage), ("second", fail_once_stage)],
    )
    with pytest.raises(Exception, match="outage"):
        corpus_pipeline.run(spark, odd_corpus, str(tmp_path))
    result = corpus_pipeline.run(spark, odd_corpus, str(tmp_path))
    assert stage_calls == ["first", "second", "second"]
    assert collect_sorted_rows(result) == [(doc_id,) for doc_id in range(3_000, 3_012)]


@pytest.mark.parametrize(
    "query",
    [
        queries.token_counts,
        queries.licence_scan,
        queries.simhash_groups,
        queries.secret_scan,
        queries.warc_round_trip,
        queries.quality_rules,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.benchmark_contamination,
        queries.sequence_packing,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
