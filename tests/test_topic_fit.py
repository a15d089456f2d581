"""Compare vectorized topic fitting with Spark's built-in LDA."""

import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA

from casework.incidents import narratives, topic_fit

WORDS = ["".join(letters) for letters in product("kmz", "aeiou", "qxv")]


def generate_narratives(count):
    """Generate synthetic narratives of widely varying length, including empty and null ones."""
    rng = random.Random(11)
    texts = [" ".join(rng.choices(WORDS[i % 30 :], k=i % 70)) for i in range(count)]
    return [*texts, None, " ".join(WORDS * 40)]


def fit(spark, texts):
    rows = [(str(i), text) for i, text in enumerate(texts)]
    incidents_df = spark.createDataFrame(rows, "crime_id string, narrative string")
    return narratives.fit_topics(
        incidents_df, narratives.load_english_stop_words(spark), topics=3
    )


@pytest.mark.parametrize(
    "texts",
    [generate_narratives(150), ["bank loan", "loan bank bank", ""]],
    ids=["many", "three"],
)
def test_topics_match_spark_lda_without_running_its_iterations(
    spark, monkeypatch, texts
):
    original_fit, max_iter_values = LDA._fit, []

    def fit_spy(lda, documents_df):
        max_iter_values.append(lda.getMaxIter())
        return original_fit(lda, documents_df)

    monkeypatch.setattr(LDA, "_fit", fit_spy)
    topics, vectors_df = fit(spark, texts)
    assert not any(max_iter_values)

    reference_model = LDA(
        k=3, maxIter=20, seed=42, optimizer="online", subsamplingRate=1.0
    ).fit(vectors_df)
    for getter in (
        type(reference_model).topicsMatrix,
        type(reference_model).estimatedDocConcentration,
    ):
        actual = getter(topics.model).toArray()
        expected = getter(reference_model).toArray()
        assert actual == pytest.approx(expected, rel=1e-7)


def test_length_bucketing_bounds_slice_size_without_truncating_documents(monkeypatch):
    monkeypatch.setattr(topic_fit, "SLICE_CELLS", 400)
    lengths = [i % 60 for i in range(200)]
    rows = [
        {
            "document": i,
            "term_indices": list(range(length)),
            "term_counts": [2] * length,
        }
        for i, length in enumerate(lengths)
        for _ in range(i % 3)
    ]
    slices = list(
        topic_fit._bucket_by_length(pa.RecordBatch.from_pylist(rows), topics=2)
    )
    total_tokens = sum(
        (counts * draws).sum() for buckets in slices for _, counts, draws in buckets
    )
    assert total_tokens == sum(sum(row["term_counts"]) for row in rows)
    assert max(
        sum(counts.size for _, counts, _ in buckets) for buckets in slices
    ) <= 1.5 * (200 + 60)
