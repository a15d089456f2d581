"""Fit an LDA topic model with online variational Bayes, using vectorised inference in each task.

`LDA.fit` produces the same model for the same seed, but processes documents one at a time.
Only the expected topic-term counts are collected to the driver, regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.incidents.likelihood import BERNOULLI_NUMBERS, RECURRENCE_SHIFT
from casework.operators.workers import ship_library
from casework.sources.storage import cached

# Approximate number of (term, topic) pairs in each slice of documents that a task processes.
SLICE_CELLS = 2**20

# A document's posterior has converged once its mean absolute change per topic is at most this.
_TOLERANCE = 1e-3
# Shape of the gamma distribution (with mean 1) used to initialise posteriors.
_INIT_GAMMA_SHAPE = 100.0
# Maximum ratio between the numbers of terms of any two documents in a block.
_MAX_PADDING_RATIO = 1.5


def fit_lda(lda: LDA, vectors: DataFrame) -> LocalLDAModel:
    """Fit an online `lda` estimator to a non-empty DataFrame of term vectors."""
    spark = vectors.sparkSession
    ship_library(spark)
    initial_model = lda.fit(vectors.limit(1), {lda.maxIter: 0})
    topics = initial_model.topicsMatrix().toArray().T
    prior = initial_model.estimatedDocConcentration().toArray()
    is_smoothing_set = lda.isSet(lda.topicConcentration)
    smoothing = lda.getTopicConcentration() if is_smoothing_set else 1 / lda.getK()
    seed_rng = spark._jvm.java.util.Random(lda.getSeed())
    # Skip the first seed, which was used to initialise the topics.
    seed_rng.nextLong()

    document_id = F.monotonically_increasing_id().alias("document")
    with cached(
        vectors.select(document_id, "term_indices", "term_counts")
    ) as documents:
        corpus_size = documents.count()
        num_partitions = documents.rdd.getNumPartitions()
        scale = corpus_size / math.ceil(corpus_size * lda.getSubsamplingRate())
        iteration = 0
        for _ in range(lda.getMaxIter()):
            minibatch = documents.sample(
                True, lda.getSubsamplingRate(), seed_rng.nextLong()
            )
            if minibatch.isEmpty():
                continue
            iteration += 1
            initial_posteriors = _starts(
                spark, seed_rng.nextLong(), num_partitions, len(prior)
            )
            counts, mean_log_theta = _run_e_step(
                minibatch, topics, prior, initial_posteriors
            )
            if mean_log_theta is None:
                continue
            rate = (lda.getLearningOffset() + iteration) ** -lda.getLearningDecay()
            topics = (1 - rate) * topics + rate * (counts * scale + smoothing)
            if lda.getOptimizeDocConcentration():
                prior = _update_prior(prior, mean_log_theta, rate)
    return _to_spark_model(spark, lda, topics, prior, smoothing)


def _starts(
    spark: SparkSession, seed: int, num_partitions: int, topics: int
) -> np.ndarray:
    """Sample the initial posterior for each partition's documents the same way as `LDA.fit`."""
    distributions = spark._jvm.breeze.stats.distributions
    gamma = distributions.Gamma
    rand_basis = distributions.RandBasis
    mersenne_twister = spark._jvm.org.apache.commons.math3.random.MersenneTwister
    rngs = (
        rand_basis(mersenne_twister(seed + partition))
        for partition in range(num_partitions)
    )
    samplers = (gamma(_INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, rng) for rng in rngs)
    return np.array([[sampler.draw() for _ in range(topics)] for sampler in samplers])


def _run_e_step(
    minibatch: DataFrame,
    topics: np.ndarray,
    prior: np.ndarray,
    initial_posteriors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the expected topic-term counts and the mean expected log topic proportions.

    The mean is taken over non-empty documents, and is None if there are none.
    """
    exp_elog_beta = np.exp(_dirichlet_expectation(topics.T)).T
    infer = partial(_compute_sufficient_stats, exp_elog_beta, prior, initial_posteriors)
    partition_sums = minibatch.mapInArrow(infer, "sums binary").rdd.map(
        lambda row: np.frombuffer(row.sums)
    )
    sums = partition_sums.treeReduce(np.add).reshape(len(prior), -1)
    counts = sums[:, :-2]
    log_theta_sums = sums[:, -2]
    num_documents = sums[0, -1]
    return counts * exp_elog_beta, (
        log_theta_sums / num_documents if num_documents else None
    )


def _update_prior(
    prior: np.ndarray, mean_log_theta: np.ndarray, rate: float
) -> np.ndarray:
    """Take a damped Newton step towards the maximum-likelihood prior, if it stays positive."""
    gradient = mean_log_theta - _dirichlet_expectation(prior)
    curvature = _trigamma(prior)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(prior.sum())
    )
    updated_prior = prior + rate * (gradient - correction) / curvature
    return updated_prior if (updated_prior > 0).all() else prior


def _to_spark_model(
    spark: SparkSession,
    lda: LDA,
    topics: np.ndarray,
    prior: np.ndarray,
    smoothing: float,
) -> LocalLDAModel:
    """Build a `LocalLDAModel` through the JVM, since PySpark cannot construct one from topics."""
    new_java_obj, (num_topics, vocab_size) = lda._new_java_obj, topics.shape
    matrix = Matrices.dense(vocab_size, num_topics, topics.ravel())
    mllib_model = new_java_obj(
        "org.apache.spark.mllib.clustering.LocalLDAModel",
        new_java_obj("org.apache.spark.mllib.linalg.Matrices.fromML", matrix),
        new_java_obj(
            "org.apache.spark.mllib.linalg.Vectors.fromML", Vectors.dense(prior)
        ),
        smoothing,
        _INIT_GAMMA_SHAPE,
    )
    ml_model = new_java_obj(
        "org.apache.spark.ml.clustering.LocalLDAModel",
        lda.uid,
        vocab_size,
        mllib_model,
        spark._jsparkSession,
    )
    return lda._copyValues(LocalLDAModel(ml_model))


@dataclass(frozen=True)
class _DocumentBlock:
    """Documents of similar length, padded with zero counts. The last axis indexes documents.

    `counts` has one row per term position, and `odds` holds that term's weight in each topic.
    """

    counts: np.ndarray
    odds: np.ndarray

    def __len__(self) -> int:
        return self.counts.shape[-1]

    def only(self, mask: np.ndarray) -> _DocumentBlock:
        return _DocumentBlock(
            self.counts.compress(mask, axis=-1), self.odds.compress(mask, axis=-1)
        )

    def surprise(self, topic_weights: np.ndarray) -> np.ndarray:
        """Divide each term count by the term's likelihood under the document's topic weights."""
        return self.counts / (
            np.einsum("tpd,td->pd", self.odds, topic_weights) + 1e-100
        )

    def mentions(self, topic_weights: np.ndarray) -> np.ndarray:
        """Return the expected number of words assigned to each topic in each document."""
        return topic_weights * np.einsum(
            "tpd,pd->td", self.odds, self.surprise(topic_weights)
        )


def _compute_sufficient_stats(
    exp_elog_beta: np.ndarray,
    prior: np.ndarray,
    initial_posteriors: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the sufficient statistics for one partition.

    Each topic's row holds the expected term counts divided by `exp_elog_beta`, followed by the
    sum of expected log topic proportions and the document count.
    """
    start, (num_topics, vocab_size) = (
        initial_posteriors[TaskContext.get().partitionId()],
        exp_elog_beta.shape,
    )
    sums = np.zeros((num_topics, vocab_size + 2))
    for batch in batches:
        for buckets in _bucket_by_length(batch, num_topics):
            blocks = [
                _DocumentBlock(counts, exp_elog_beta.take(indices, axis=1))
                for indices, counts, _ in buckets
            ]
            posteriors = _split_by_block(
                blocks, _infer_posteriors(blocks, prior, start)
            )
            for (indices, _, sample_counts), (block, posterior) in zip(
                buckets, posteriors
            ):
                topic_weights = _exp_digamma(posterior)
                scaled_counts = block.surprise(topic_weights) * sample_counts
                for row, weights in zip(sums, topic_weights):
                    row[:-2] += np.bincount(
                        indices.ravel(), (scaled_counts * weights).ravel(), vocab_size
                    )
                sums[:, -2] += _dirichlet_expectation(posterior) @ sample_counts
                sums[:, -1] += sample_counts.sum()
    yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()]})


def _bucket_by_length(
    batch: pa.RecordBatch, topics: int
) -> Iterator[list[tuple[np.ndarray, ...]]]:
    """Bucket non-empty documents by length, yielding one list of buckets per slice.

    A bucket holds padded term indices, padded term counts and how often each document was sampled.
    """
    _, rows, sample_counts = np.unique(
        batch["document"].to_numpy(), return_index=True, return_counts=True
    )
    indices, counts = (
        batch[name].flatten().to_numpy() for name in ("term_indices", "term_counts")
    )
    lengths = batch["term_indices"].value_lengths().to_numpy()
    offsets, lengths = (lengths.cumsum() - lengths)[rows], lengths[rows]

    def pad_bucket(bucket: np.ndarray) -> tuple[np.ndarray, ...]:
        positions = np.arange(lengths[bucket].max())[:, None]
        is_valid = positions < lengths[bucket]
        flat_idx = offsets[bucket] + positions * is_valid
        return (
            indices[flat_idx],
            np.where(is_valid, counts[flat_idx], 0.0),
            sample_counts[bucket],
        )

    by_length = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
    for doc_slice in _split_on_key_change(
        by_length, lengths[by_length].cumsum() * topics // SLICE_CELLS
    ):
        yield [
            pad_bucket(bucket)
            for bucket in _split_on_key_change(
                doc_slice, np.log(lengths[doc_slice]) // math.log(_MAX_PADDING_RATIO)
            )
        ]


def _split_on_key_change(items: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
    """Split `items` into consecutive runs with the same key."""
    return np.split(items, np.flatnonzero(np.diff(keys)) + 1) if len(items) else []


def _split_by_block(
    blocks: Sequence[_DocumentBlock], values: np.ndarray
) -> Iterator[tuple[_DocumentBlock, np.ndarray]]:
    """Yield each block with its slice of `values`, whose last axis spans all blocks' documents."""
    end = 0
    for block in blocks:
        start, end = end, end + len(block)
        yield block, values[..., start:end]


def _infer_posteriors(
    blocks: Sequence[_DocumentBlock], prior: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return each document's Dirichlet topic posterior from the iteration where it converges."""
    doc_indices = np.arange(sum(map(len, blocks)))
    current = np.repeat(start[:, None], len(doc_indices), axis=1)
    posteriors, is_active = np.empty_like(current), np.ones(len(doc_indices), bool)
    while blocks:
        block_weights = _split_by_block(blocks, _exp_digamma(current))
        updated = (
            np.hstack([block.mentions(weights) for block, weights in block_weights])
            + prior[:, None]
        )
        exceeds_tolerance = np.abs(updated - current).sum(axis=0) > _TOLERANCE * len(
            prior
        )
        converged = np.flatnonzero(is_active & ~exceeds_tolerance)
        posteriors[:, doc_indices[converged]] = updated[:, converged]
        current, is_active = updated, is_active & exceeds_tolerance
        # Dropping converged documents copies the rest, so defer it until enough have converged.
        if np.count_nonzero(is_active) < 0.7 * len(is_active):
            blocks = [
                block.only(mask)
                for block, mask in _split_by_block(blocks, is_active)
                if mask.any()
            ]
            current = current.compress(is_active, axis=1)
            doc_indices = doc_indices[is_active]
            is_active = is_active[is_active]
    return posteriors


def _dirichlet_expectation(concentrations: np.ndarray) -> np.ndarray:
    """Return the expected log proportions under the Dirichlet distribution in each column."""
    return _digamma(concentrations) - _digamma(concentrations.sum(axis=0))


def _digamma(values: np.ndarray) -> np.ndarray:
    return np.log(values + RECURRENCE_SHIFT) - _digamma_correction(values)


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    return (values + RECURRENCE_SHIFT) * np.exp(-_digamma_correction(values))


def _digamma_correction(values: np.ndarray) -> np.ndarray:
    """Return `log(values + RECURRENCE_SHIFT) - digamma(values)`.

    Recurrence terms are paired from opposite ends so that each pair needs only one division.
    """
    inverse = 1 / (values + RECURRENCE_SHIFT)
    inverse_squared, series = inverse * inverse, 0.0
    for order, bernoulli in reversed(BERNOULLI_NUMBERS.items()):
        series += bernoulli / order
        series *= inverse_squared
    last = values + (RECURRENCE_SHIFT - 1)
    product = values * last
    reciprocal_sum = 1 / product
    for step in range(1, RECURRENCE_SHIFT // 2):
        reciprocal_sum += 1 / (product + step * (RECURRENCE_SHIFT - 1 - step))
    return reciprocal_sum * (values + last) + 0.5 * inverse + series


def _trigamma(values: np.ndarray) -> np.ndarray:
    shifted = values + RECURRENCE_SHIFT
    series = sum(
        bernoulli / shifted ** (order + 1)
        for order, bernoulli in BERNOULLI_NUMBERS.items()
    )
    return (
        1 / shifted
        + 0.5 / shifted**2
        + series
        + sum((values + step) ** -2 for step in range(RECURRENCE_SHIFT))
    )
