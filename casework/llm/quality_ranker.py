"""A quality classifier trained on pairwise preferences with the Bradley-Terry model.

A document's strength is a weighted sum of its features from `extract_text_features`, and the
probability that one document is preferred to another is the logistic function of the difference in
strength. The weights are therefore fitted by logistic regression, without an intercept, on the
feature differences of preference pairs. Strengths only define a ranking, so the pass cutoff is
chosen afterwards as a quantile of the strengths across the whole corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.labels import sample_labels, join_document_texts
from casework.llm.tasks import apply_text_udf
from casework.llm.text_features import FEATURES, extract_text_features
from casework.operators.skew import lookup_join
from casework.sources.storage import materialize, scratch_scope

MAX_EXAMPLES = 20_000
PAIRS_PER_EXAMPLE = 2
SEED = 42
REG_PARAM = 1e-5
MAX_ITERATIONS = 40

# The score of a document whose strength equals the cutoff.
PASS_THRESHOLD = 0.3

# Quantiles are exact for strengths quantised to this many steps per unit. Features are bounded, so
# the aggregation buffer holds a bounded number of values regardless of corpus size.
STRENGTH_STEPS = 128
REJECT_SHARES = tuple(np.linspace(0, 1, 1001).tolist())


@dataclass(frozen=True)
class QualityModel:
    """Weights for `FEATURES` and the minimum passing strength. Scores depend only on the text."""

    weights: tuple[float, ...]
    cutoff: float = 0.0

    def strength(self, spark: SparkSession) -> Column:
        """Compute the Bradley-Terry strength of each row's full text."""
        weights = np.array(self.weights)
        return apply_text_udf(
            spark,
            lambda texts: (extract_text_features(texts) * weights).sum(axis=1),
            "double",
        )

    def score(self, strength: Column) -> Column:
        """Map a strength to a score from 0 to 1 that equals `PASS_THRESHOLD` at the cutoff."""
        return PASS_THRESHOLD / (
            PASS_THRESHOLD + (1 - PASS_THRESHOLD) * F.exp(self.cutoff - strength)
        )

    def score_documents(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` and `passes` for each row.

        Null and empty texts have strength 0. Duplicate rows and rows with a null id are all
        scored, and a strength equal to the cutoff passes. Other columns are ignored, and empty
        input returns no rows.
        """
        score = self.score(self.strength(docs.sparkSession))
        scored = docs.select("doc_id", score.alias("score"))
        return scored.withColumn("passes", F.col("score") >= PASS_THRESHOLD)

    def keep_passing(self, docs: DataFrame) -> DataFrame:
        """Filter to the passing rows, preserving all columns. Requires no shuffle."""
        return docs.where(
            self.score(self.strength(docs.sparkSession)) >= PASS_THRESHOLD
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a model on at most `max_examples` labels (`doc_id`, `quality`), ranking 1 above 0.

    The cutoff is the `reject_fraction` quantile of the strengths of all `docs`. By default the
    fraction is chosen, in steps of 0.1%, to minimise misclassified examples, so nothing is dropped
    from a clean corpus. Labels with a null or no matching document are ignored. Unless both
    classes remain, the model cannot be trained and every document passes.
    """
    with scratch_scope(docs.sparkSession):
        sample = sample_labels(labels, ["quality"], max_examples)
        features = materialize(
            extract_document_features(join_document_texts(sample, docs))
        )
        examples = features.join(F.broadcast(sample), "doc_id")
        weights = fit_weights(features, build_preference_pairs(examples))
        if not any(weights):
            return QualityModel(weights)
        fractions = REJECT_SHARES if reject_fraction is None else [reject_fraction]
        cutoffs = compute_strength_quantiles(docs, weights, fractions)
        return QualityModel(weights, _select_best_cutoff(cutoffs, examples, weights))


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return one `features` array per `doc_id`, keeping the minimum array for duplicate ids."""

    def to_feature_arrays(texts: pa.Array) -> pa.Array:
        values = extract_text_features(texts).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURES), values
        )

    features = apply_text_udf(
        docs.sparkSession, to_feature_arrays, "array<double>"
    ).alias("features")
    by_id = docs.select("doc_id", features).groupBy("doc_id")
    return by_id.agg(F.min("features").alias("features"))


def build_preference_pairs(
    sample: DataFrame, pairs_per_example: int = PAIRS_PER_EXAMPLE
) -> DataFrame:
    """Pair each example with random examples of the opposite label, as `better` and `worse` ids.

    The sample is collected to the driver, so its size must be bounded.
    """
    labels = sample.select("doc_id", "quality").toArrow().sort_by("doc_id")
    ids = labels["doc_id"].to_numpy()
    is_positive = labels["quality"].to_numpy() == 1
    positives = np.repeat(ids[is_positive], pairs_per_example)
    negatives = np.repeat(ids[~is_positive], pairs_per_example)
    if not (positives.size and negatives.size):
        positives = negatives = ids[:0]
    rng = np.random.default_rng(SEED)
    pairs = {
        "better": np.concatenate([positives, rng.choice(positives, negatives.size)]),
        "worse": np.concatenate([rng.choice(negatives, positives.size), negatives]),
    }
    return sample.sparkSession.createDataFrame(pa.table(pairs))


def fit_weights(features: DataFrame, preferences: DataFrame) -> tuple[float, ...]:
    """Fit Bradley-Terry weights on pairs of `better` and `worse` ids from any source.

    `features` is the materialized output of `extract_document_features`. If no pair has features
    for both ids, all weights are 0.
    """
    for side in ("better", "worse"):
        preferences = lookup_join(
            preferences, features.toDF(side, f"{side}_features"), side, "inner"
        )

    def build_example(first: str, second: str, label: float) -> Column:
        difference = F.zip_with(
            f"{first}_features", f"{second}_features", lambda a, b: a - b
        )
        return F.struct(
            array_to_vector(difference).alias("features"), F.lit(label).alias("label")
        )

    symmetric_examples = F.array(
        build_example("better", "worse", 1.0), build_example("worse", "better", 0.0)
    )
    differences = materialize(preferences.select(F.inline(symmetric_examples)))
    if differences.isEmpty():
        return (0.0,) * len(FEATURES)
    regression = LogisticRegression(
        fitIntercept=False,
        standardization=False,
        regParam=REG_PARAM,
        maxIter=MAX_ITERATIONS,
    )
    return tuple(regression.fit(differences).coefficients.toArray().tolist())


def compute_strength_quantiles(
    docs: DataFrame, weights: tuple[float, ...], probabilities: Sequence[float]
) -> np.ndarray:
    """Compute strength quantiles over all rows at the given probabilities in a single scan."""
    strength = QualityModel(weights).strength(docs.sparkSession)
    quantised = docs.select(F.floor(strength * STRENGTH_STEPS).alias("steps"))
    quantiles = quantised.agg(
        F.percentile("steps", F.expr(f"array({', '.join(map(str, probabilities))})"))
    )
    return np.array(quantiles.first()[0] or [0.0] * len(probabilities)) / STRENGTH_STEPS


def _select_best_cutoff(
    cutoffs: np.ndarray, examples: DataFrame, weights: tuple[float, ...]
) -> float:
    """Among the cutoffs with the fewest misclassifications, return the closest to their midpoint."""
    labelled = examples.select("quality", "features").toArrow()
    features = (
        labelled["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(labelled), -1)
    )
    strengths = features @ weights
    is_positive = labelled["quality"].to_numpy() == 1
    false_negatives, true_negatives = (
        np.searchsorted(np.sort(strengths[mask]), cutoffs)
        for mask in (is_positive, ~is_positive)
    )
    errors = false_negatives - true_negatives
    best = cutoffs[errors == errors.min()]
    return float(best[np.abs(best - (best[0] + best[-1]) / 2).argmin()])
