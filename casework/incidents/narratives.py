"""Vocabulary building, term vectors and LDA topic modelling for incident narratives."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.functions.numbers import percent
from casework.functions.text import null_if_missing, terms
from casework.incidents.likelihood import compute_likelihood_bound
from casework.incidents.topic_fit import fit_lda
from casework.operators.frames import repartition_small_scan
from casework.operators.summaries import top_n_with_rank
from casework.sources.storage import checkpoint
from casework.sources.tables import create_small_df

log = logging.getLogger(__name__)

VOCABULARY_SIZE = 3_000
MIN_DOCUMENTS = 2
NUM_TOPICS = 8
ITERATIONS = 20
SEED = 42
TERMS_PER_TOPIC = 5


def load_english_stop_words(spark: SparkSession) -> DataFrame:
    """Load Spark's default English stop words, for users without a custom stop word table."""
    words = StopWordsRemover.loadDefaultStopWords("english")
    return create_small_df(spark, [(word,) for word in words], "word string")


def tokenize_narratives(incidents: DataFrame) -> DataFrame:
    """Replace `narrative` with its tokens in `terms`; missing-value placeholders yield none."""
    return incidents.withColumn("terms", terms(null_if_missing("narrative"))).drop(
        "narrative"
    )


def build_vocabulary(
    documents: DataFrame, stop_words: DataFrame, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the most frequent terms that occur in at least two documents.

    Terms are indexed from 0, with ties broken alphabetically. Concatenating each document's
    distinct terms with its full term list gives document and term frequencies in one aggregation,
    without document ids. Stop words are filtered out after aggregation rather than from the text.
    """
    is_occurrence = F.col("position") >= F.col("distinct_terms")
    counts = (
        documents.withColumn("once_each", F.array_distinct("terms"))
        .withColumn("distinct_terms", F.size("once_each"))
        .withColumn("listed", F.concat("once_each", "terms"))
        .select(
            "distinct_terms", F.posexplode_outer("listed").alias("position", "term")
        )
        .groupBy("term")
        .agg(
            F.count_if(is_occurrence).alias("term_count"),
            F.count_if(~is_occurrence).alias("document_count"),
        )
        .where(F.col("document_count") >= MIN_DOCUMENTS)
        .join(stop_words.select(F.col("word").alias("term")), "term", "left_anti")
    )
    return top_n_with_rank(counts, size, F.desc("term_count"), "term").select(
        "term", (F.col("rank") - 1).alias("term_index"), "term_count", "document_count"
    )


@dataclass(frozen=True)
class Vectorizer:
    """Converts documents to term count vectors. `model` is None if the vocabulary is empty."""

    model: CountVectorizerModel | None

    @classmethod
    def fit(
        cls, documents: DataFrame, stop_words: DataFrame, size: int = VOCABULARY_SIZE
    ) -> Vectorizer:
        rows = build_vocabulary(documents, stop_words, size).collect()
        vocabulary = [row.term for row in sorted(rows, key=lambda row: row.term_index)]
        if not vocabulary:
            return cls(None)
        return cls(
            CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features")
        )

    def transform(self, documents: DataFrame) -> DataFrame:
        """Replace `terms` with a sparse vector, also exposed as `term_indices` and `term_counts`."""
        if self.model is None:
            indices = counts = F.array()
        else:
            documents = self.model.transform(documents)
            indices, counts = (
                F.unwrap_udt("features")[field] for field in ("indices", "values")
            )
        sparse_cols = {
            "term_indices": indices.cast("array<int>"),
            "term_counts": counts.cast("array<int>"),
        }
        total = F.aggregate("term_counts", F.lit(0), lambda acc, count: acc + count)
        return (
            documents.withColumns(sparse_cols)
            .withColumn("term_total", total)
            .drop("terms")
        )


@dataclass(frozen=True)
class TopicScore:
    """Topic model evaluation metrics for a corpus. The likelihood is a variational lower bound."""

    documents: int
    log_likelihood: float | None
    log_perplexity: float | None


@dataclass(frozen=True)
class TopicModel:
    """An LDA model and its vectorizer. `model` is None if the vocabulary is empty."""

    vectorizer: Vectorizer
    topics: int
    model: LocalLDAModel | None

    def top_terms(self, spark: SparkSession, count: int = TERMS_PER_TOPIC) -> DataFrame:
        """Return the top `count` terms of each topic with their rank and probability."""
        rows = []
        if self.model:
            vocabulary: Sequence[str] = self.vectorizer.model.vocabulary
            for topic, indices, weights in self.model.describeTopics(count).collect():
                ranked = enumerate(zip(indices, weights), start=1)
                rows += [
                    (topic, rank, vocabulary[index], weight)
                    for rank, (index, weight) in ranked
                ]
        return create_small_df(
            spark, rows, "topic int, rank int, term string, weight double"
        )

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add `topic_weights` (all 0 for a document without terms) and the dominant `topic`."""
        if self.model is None:
            predictions = vectors.withColumn(
                "topic_weights", F.lit([0.0] * self.topics)
            )
        else:
            topic_weights = vector_to_array(F.col("topicDistribution"))
            predictions = self.model.transform(vectors).withColumn(
                "topic_weights", topic_weights
            )
        argmax = F.array_position("topic_weights", F.array_max("topic_weights")) - 1
        topic = argmax.cast("int").alias("topic")
        return predictions.select(*vectors.columns, "topic_weights", topic)

    def score(self, vectors: DataFrame) -> TopicScore:
        """Compute log likelihood and log perplexity over all documents, and log the result."""
        num_documents, num_tokens = vectors.agg(
            F.count("*"), F.sum("term_total")
        ).first()
        if self.model is None or not num_tokens:
            return TopicScore(num_documents, None, None)
        log_likelihood = compute_likelihood_bound(self.model, self.assign(vectors))
        score = TopicScore(num_documents, log_likelihood, -log_likelihood / num_tokens)
        log.info("%s", score)
        return score

    def save(self, models: str) -> None:
        """Save the vectorizer and LDA model to the `models` folder, overwriting existing ones."""
        if self.model is None:
            log.warning("no topic model to save: no term is in two narratives")
            return
        self.vectorizer.model.write().overwrite().save(f"{models}/count_vectorizer")
        self.model.write().overwrite().save(f"{models}/lda")

    @classmethod
    def load(cls, models: str) -> TopicModel:
        vectorizer = Vectorizer(CountVectorizerModel.load(f"{models}/count_vectorizer"))
        model = LocalLDAModel.load(f"{models}/lda")
        return cls(vectorizer, model.getK(), model)


def fit_topics(
    incidents: DataFrame,
    stop_words: DataFrame,
    topics: int = NUM_TOPICS,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> tuple[TopicModel, DataFrame]:
    """Fit the vectorizer and LDA on the narratives, and return the model and term vectors."""
    documents = checkpoint(tokenize_narratives(incidents))
    vectorizer = Vectorizer.fit(documents, stop_words, vocabulary_size)
    # Sort so that seeded sampling selects the same documents in every run.
    sorted_docs = repartition_small_scan(documents).sortWithinPartitions(
        "crime_id", "terms"
    )
    vectors = checkpoint(vectorizer.transform(sorted_docs))
    if vectorizer.model is None:
        return TopicModel(vectorizer, topics, None), vectors
    # Use a subsampling rate of 100% per iteration instead of Spark's default 5%.
    lda = LDA(
        k=topics, maxIter=ITERATIONS, seed=SEED, optimizer="online", subsamplingRate=1.0
    )
    return TopicModel(vectorizer, topics, fit_lda(lda, vectors)), vectors


def compute_topic_shares(assignments: DataFrame, *group_cols: str) -> DataFrame:
    """Return the count and percentage of documents per dominant topic within each group.

    Documents without terms have no meaningful topic and are excluded.
    """
    group_total = F.sum("incidents").over(Window.partitionBy(*group_cols))
    return (
        assignments.where(F.col("term_total") > 0)
        .groupBy(*group_cols, "topic")
        .agg(F.count("*").alias("incidents"))
        .withColumn("share_pct", percent("incidents", group_total, 2))
    )
