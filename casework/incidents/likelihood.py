"""The variational lower bound (ELBO) on the log likelihood of documents under a topic model.

`LDAModel.logLikelihood` returns the same value, but iterates over the whole vocabulary for every
document. Here the cost per document scales only with the terms it contains.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import LocalLDAModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.sources.tables import create_small_df

# With these Bernoulli numbers, Stirling's series is accurate to 11 decimals for x >= this shift.
RECURRENCE_SHIFT = 8
BERNOULLI_NUMBERS = {2: 1 / 6, 4: -1 / 30, 6: 1 / 42, 8: -1 / 30}


def compute_likelihood_bound(model: LocalLDAModel, assignments: DataFrame) -> float:
    """Compute the ELBO from term vectors with `topic_weights`. At least one must be non-empty."""
    prior = model.estimatedDocConcentration().toArray().tolist()
    log_prior_norm = math.lgamma(sum(prior)) - sum(map(math.lgamma, prior))
    # A document's topic weights are its Dirichlet posterior parameters, normalised by this sum.
    posterior_sum = F.col("term_total") + sum(prior)

    def compute_topic_contribution(posterior: Column, topic: Column) -> Column:
        expected_count = posterior - F.lit(prior)[topic]
        return _log_gamma(posterior) - expected_count * F.col("topic_logs")[topic]

    # `topic_logs` is unnormalised: the normaliser cancels between the mixture and term bounds.
    mixture_bound = (
        _array_sum(F.transform("posterior", compute_topic_contribution))
        - _log_gamma(posterior_sum)
        + log_prior_norm
    )
    document_terms = (
        assignments.withColumn(
            "posterior",
            F.transform("topic_weights", lambda weight: weight * posterior_sum),
        )
        .where(F.col("term_total") > 0)
        .withColumn("topic_logs", F.transform("posterior", _digamma))
        .withColumn("of_mixture", mixture_bound)
        .select("*", F.posexplode("term_indices").alias("position", "term_index"))
        .join(
            F.broadcast(_expected_term_log_probs(assignments.sparkSession, model)),
            "term_index",
        )
        .withColumn("logs", F.zip_with("topic_logs", "term_logs", lambda x, y: x + y))
        .withColumn("peak", F.array_max("logs"))
    )
    max_log = F.col("peak")
    position = F.col("position")
    term_bound = max_log + F.log(
        _array_sum(F.transform("logs", lambda x: F.exp(x - max_log)))
    )
    corpus_bound = F.sum(F.col("term_counts")[position] * term_bound)
    corpus_bound += F.sum(F.when(position == 0, F.col("of_mixture")))
    topics_bound = model.logLikelihood(assignments.limit(0))
    return document_terms.agg(corpus_bound).first()[0] + topics_bound


def _expected_term_log_probs(spark: SparkSession, model: LocalLDAModel) -> DataFrame:
    """Return the expected log probability of each vocabulary term under each topic."""
    weights = model.topicsMatrix().toArray()
    terms = create_small_df(
        spark, enumerate(weights.tolist()), "term_index int, weights array<double>"
    )
    totals = F.lit(weights.sum(axis=0).tolist())
    log_probs = F.zip_with(
        "weights", totals, lambda weight, total: _digamma(weight) - _digamma(total)
    )
    return terms.select("term_index", log_probs.alias("term_logs"))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _digamma(value: Column) -> Column:
    shifted = value + RECURRENCE_SHIFT
    series = sum(
        bernoulli / order / shifted**order
        for order, bernoulli in BERNOULLI_NUMBERS.items()
    )
    return (
        F.log(shifted)
        - 0.5 / shifted
        - series
        - sum(1 / (value + step) for step in range(RECURRENCE_SHIFT))
    )


def _log_gamma(value: Column) -> Column:
    shifted = value + RECURRENCE_SHIFT
    series = sum(
        bernoulli / (order * (order - 1)) / shifted ** (order - 1)
        for order, bernoulli in BERNOULLI_NUMBERS.items()
    )
    shift_correction = F.log(
        math.prod(value + step for step in range(RECURRENCE_SHIFT))
    )
    return (
        (shifted - 0.5) * F.log(shifted)
        - shifted
        + math.log(math.tau) / 2
        + series
        - shift_correction
    )
