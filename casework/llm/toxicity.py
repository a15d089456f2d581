"""Multi-label toxicity scoring with a classifier chain (Read et al., "Classifier Chains", 2009).

Each category has a logistic regression over binary bag-of-words features and the probabilities of
the preceding categories. Training uses out-of-fold probabilities: in-sample predictions are
overconfident, so later classifiers would give them too much weight.

Features are not normalised by text length, so a few abusive words are not diluted in a long text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.documents import sanitised_text
from casework.llm.expressions import nested_literal, extract_matches
from casework.llm.labels import sample_labels, join_document_texts
from casework.llm.logistic import DesignMatrix, fit_logistic, sigmoid
from casework.operators.frames import with_column_evaluated_once
from casework.sources.storage import materialize, scratch_scope

MAX_EXAMPLES = 30_000
MAX_TERMS = 2_000
NUM_FOLDS = 3
REG_PARAM = 0.1

# Minimum G-test statistic for a word overrepresented in toxic texts to be selected as a feature.
MIN_TERM_SCORE = 7.0

# English keywords used to derive per-category weak labels from a binary toxicity label.
CATEGORY_KEYWORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "shoot", "stab", "strangle"),
}


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression for one category. Weight order: terms, intercept, previous categories.

    If there were no positive examples, `weights` is None and the probability is 0.
    """

    category: str
    weights: np.ndarray | None

    def probability(self, n_terms: int, previous_cols: Sequence[str]) -> Column:
        """Return the predicted probability from the indices in `terms` and `previous_cols`."""
        if self.weights is None:
            return F.lit(0.0)
        term_weights = nested_literal(self.weights[:n_terms].tolist(), "array<double>")
        intercept, *previous_weights = self.weights[n_terms:].tolist()
        logit = F.aggregate(
            "terms", F.lit(intercept), lambda acc, term: acc + term_weights[term]
        )
        for name, weight in zip(previous_cols, previous_weights, strict=True):
            logit += weight * F.col(name)
        return 1 / (1 + F.exp(-logit))


@dataclass(frozen=True)
class ToxicityClassifierChain:
    """The selected vocabulary and one classifier per category, in prediction order."""

    vectorizer: CountVectorizerModel
    links: tuple[CategoryClassifier, ...]

    def score_documents(self, docs: DataFrame) -> DataFrame:
        """Score each full text, returning `doc_id` and one `<category>_probability` per category.

        Null and empty texts score the same as any text with no vocabulary terms. Duplicate rows and
        rows with a null id are all scored, other columns are ignored, and empty input returns no
        rows. No shuffle is required.
        """
        df = _encode_terms(
            docs.select("doc_id", _extract_words().alias("words")), self.vectorizer
        )
        output_cols = [
            f"{classifier.category}_probability" for classifier in self.links
        ]
        for i, classifier in enumerate(self.links):
            probability = classifier.probability(
                self.vectorizer.getVocabSize(), output_cols[:i]
            )
            df = df.withColumn(output_cols[i], probability)
        return df.drop("terms")


def build_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return the distinct `words` and the `labels` of at most `max_examples` documents.

    `labels` has a `doc_id` and a 0/1 column per category; rows with a null or no matching document
    are dropped. Examples are deduplicated by their words so that copies do not dominate training.
    """
    sample = join_document_texts(sample_labels(labels, categories, max_examples), docs)
    examples = sample.select(
        "doc_id",
        F.array_distinct(_extract_words()).alias("words"),
        F.struct(*categories).alias("labels"),
    )
    label_aggs = [F.max(F.col("labels")[name]).alias(name) for name in categories]
    return (
        examples.groupBy("doc_id", "labels")
        .agg(F.min("words").alias("words"))
        .groupBy("words")
        .agg(F.struct(*label_aggs).alias("labels"))
    )


def add_weak_labels(
    examples: DataFrame,
    overall_label: str,
    keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
) -> DataFrame:
    """Add a weak label per category: 1 if `overall_label` is set and a category keyword occurs."""
    labels = F.col("labels")
    for category, words in keywords.items():
        has_keyword = F.arrays_overlap("words", F.lit(list(words)))
        labels = labels.withField(
            category, F.col("labels")[overall_label] * has_keyword.cast("int")
        )
    return examples.withColumn("labels", labels)


def fit_classifier_chain(
    examples: DataFrame,
    categories: Sequence[str],
    folds: int = NUM_FOLDS,
    max_terms: int = MAX_TERMS,
) -> ToxicityClassifierChain:
    """Fit one classifier per category, in order, on the output of `build_labelled_examples`.

    Spark counts the words and encodes each example as a short array of term indices. The
    classifiers are then fitted on the driver. A category with no positive examples, including when
    the input is empty, always predicts probability 0.
    """
    if folds < 2 or not categories:
        raise ValueError("a chain needs a category and two folds or more")
    spark = examples.sparkSession
    with scratch_scope(spark):
        examples = materialize(
            examples.withColumn("fold", F.pmod(F.xxhash64("words"), F.lit(folds)))
        )
        # Split f holds out fold f. The last split matches no fold, so it trains on all examples.
        splits = range(folds + 1)
        terms_by_split = _select_predictive_terms(
            examples, categories, splits, max_terms
        )
        vocabulary = sorted(set().union(*terms_by_split)) or [""]
        vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "words", "counts")
        sample = _encode_terms(examples, vectorizer).toArrow().flatten()

    encoded = sample["terms"].combine_chunks()
    fold_ids = sample["fold"].to_numpy()
    row_idx = encoded.value_parent_indices().to_numpy()
    term_idx = encoded.flatten().to_numpy()
    split_masks = [
        np.array([term in selected for term in vocabulary])[term_idx]
        for selected in terms_by_split
    ]
    dense, classifiers = np.ones((len(sample), 1)), []
    for category in categories:
        designs = [
            DesignMatrix(row_idx[mask], term_idx[mask], len(vocabulary), dense)
            for mask in split_masks
        ]
        labels = sample[f"labels.{category}"].to_numpy()
        weights, out_of_fold = _cross_fit(designs, labels, fold_ids)
        classifiers.append(CategoryClassifier(category, weights))
        dense = np.column_stack([dense, out_of_fold])
    return ToxicityClassifierChain(vectorizer, tuple(classifiers))


def _cross_fit(
    designs: Sequence[DesignMatrix], labels: np.ndarray, fold_ids: np.ndarray
) -> tuple[np.ndarray | None, np.ndarray]:
    """Return the weights fitted on all examples and each example's out-of-fold probability."""
    out_of_fold = np.zeros(len(labels))
    if not labels.any():
        return None, out_of_fold
    for split, design in enumerate(designs):
        weights = fit_logistic(design, labels, fold_ids != split, REG_PARAM)
        out_of_fold[fold_ids == split] = sigmoid(design.times(weights))[
            fold_ids == split
        ]
    return weights, out_of_fold


def _select_predictive_terms(
    examples: DataFrame, categories: Sequence[str], splits: range, max_terms: int
) -> list[set[str]]:
    """Select, per training split, the words most associated with toxicity in any category.

    Selecting per split prevents the held-out fold's labels from leaking into its features.
    """
    is_toxic = F.array_contains(
        F.array(*(F.col("labels")[name] for name in categories)), 1
    )
    flagged = examples.select("fold", "words", is_toxic.alias("is_toxic"))
    count_aggs = []
    for split in splits:
        is_train = F.col("fold") != split
        count_aggs.append(F.count_if(is_train).alias(f"all_{split}"))
        count_aggs.append(
            F.count_if(is_train & F.col("is_toxic")).alias(f"toxic_{split}")
        )
    totals = flagged.agg(*count_aggs).first()
    term_counts = (
        flagged.withColumn("term", F.explode("words")).groupBy("term").agg(*count_aggs)
    )
    term_counts = materialize(term_counts.where(F.col(f"toxic_{splits[-1]}") > 1))

    def select_terms(split: int) -> set[str]:
        base_rate = (totals[f"toxic_{split}"] + 1) / (totals[f"all_{split}"] + 2)
        total = F.col(f"all_{split}")
        toxic = F.col(f"toxic_{split}")
        expected = total * base_rate
        g_stat = 2 * (
            _log_likelihood_term(toxic, expected)
            + _log_likelihood_term(total - toxic, total - expected)
        )
        top_terms = term_counts.where(
            (toxic > total * base_rate) & (toxic > 1) & (g_stat >= MIN_TERM_SCORE)
        )
        top_terms = top_terms.orderBy(g_stat.desc(), "term").limit(max_terms)
        return {row.term for row in top_terms.select("term").collect()}

    return [select_terms(split) for split in splits]


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return F.when(
        observed > 0, observed * F.log(F.try_divide(observed, expected))
    ).otherwise(0.0)


def _extract_words() -> Column:
    return extract_matches(F.lower(sanitised_text()), r"[\p{L}\p{M}]+")


def _encode_terms(rows: DataFrame, vectorizer: CountVectorizerModel) -> DataFrame:
    """Replace `words` with `terms`, the distinct indices of the in-vocabulary words."""
    indices = F.unwrap_udt("counts")["indices"]
    return with_column_evaluated_once(
        vectorizer.transform(rows), "terms", indices
    ).drop("words", "counts")
