"""Licence notice detection using a paragraph classifier and template matching.

A multinomial logistic regression on unigrams and bigrams predicts each paragraph's licence family
or "unknown". The temperature and the unknown-class bias are calibrated on held-out examples. A
prediction is confirmed if the paragraph also contains most of a template from that family;
unconfirmed predictions are candidates for manual review.

Paragraphs are split at blank lines and at line breaks that follow the end of a sentence, so
notices wrapped over several lines stay intact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.documents import sanitised_text
from casework.llm.expressions import let, extract_matches, word_ngrams
from casework.llm.labels import bounded_sample
from casework.llm.licence_texts import UNKNOWN
from casework.operators.frames import with_column_evaluated_once
from casework.operators.skew import lookup_join
from casework.sources.storage import cached, materialize

PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*+\n)\s*+"
WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.\d++)?"

# English stop words. They appear in features only in a bigram with a non-stop word.
STOP_WORDS = (
    "a",
    "an",
    "and",
    "are",
    "as",
    "at",
    "be",
    "by",
    "for",
    "from",
    "in",
    "is",
    "it",
    "no",
    "not",
    "of",
    "on",
    "or",
    "that",
    "the",
    "this",
    "to",
    "was",
    "with",
)

MAX_EXAMPLES = 50_000
MAX_TERMS = 2**16
REG_PARAM = 1e-4
MAX_ITERATIONS = 40

# One in this many origins is held out for calibration, a grid search over the values below.
CALIBRATION_MODULUS = 4
TEMPERATURES = np.geomspace(0.5, 4, 13)
UNKNOWN_BIASES = np.linspace(-3, 3, 13)

MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.8


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated paragraph classifier. The first entry in `families` is `UNKNOWN`."""

    families: tuple[str, ...]
    classifier: PipelineModel
    temperature: float = 1.0
    unknown_bias: float = 0.0

    def classify(self, paragraphs: DataFrame) -> DataFrame:
        """Add the predicted `family` and its `probability`, based on the `terms` column.

        Ties and predictions that do not exceed `MIN_PROBABILITY` are labelled unknown.
        """
        calibrated_logits = F.transform(
            vector_to_array("rawPrediction"),
            lambda logit, i: logit / self.temperature
            + F.when(i == 0, self.unknown_bias).otherwise(0.0),
        )

        def predict_family(logits: Column) -> Column:
            max_logit = F.array_max(logits)
            sum_exp = F.aggregate(
                logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_logit)
            )
            top_family = F.lit(list(self.families))[
                F.array_position(logits, max_logit) - 1
            ]
            family = F.when(1 / sum_exp > MIN_PROBABILITY, top_family).otherwise(
                UNKNOWN
            )
            return F.struct(family.alias("family"), (1 / sum_exp).alias("probability"))

        prediction = F.inline(F.array(let(calibrated_logits, predict_family)))
        return self.classifier.transform(paragraphs).select(
            *paragraphs.columns, prediction
        )

    def known_words(self) -> list[str]:
        """Return the vocabulary's non-stop words. A paragraph with none of them has no features."""
        words = {
            word
            for term in self.classifier.stages[0].vocabulary
            for word in term.split()
        }
        return sorted(words - set(STOP_WORDS))


def fit_licence_model(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LicenceModel:
    """Fit and calibrate a model on at most `max_examples` rows of `family`, `text` and `origin`.

    The training/calibration split is grouped by origin (for example, a site). Rows with a null
    family or text are dropped; at least one family other than unknown must remain.
    """
    valid_df = examples.select("family", "text", "origin").dropna(
        subset=["family", "text"]
    )
    sample = bounded_sample(valid_df, max_examples).withColumn(
        "terms", _extract_terms(F.col("text"))
    )
    with cached(sample):
        known_families = {
            row.family for row in sample.select("family").distinct().collect()
        } - {UNKNOWN}
        if not known_families:
            raise ValueError("there is no example of a licence to learn from")
        families = (UNKNOWN, *sorted(known_families))
        label = F.array_position(F.lit(list(families)), F.col("family")) - 1
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(families)}}
        labelled = sample.select(
            "*", label.cast("double").alias("label", metadata=label_metadata)
        )
        is_holdout = F.pmod(F.xxhash64("origin"), F.lit(CALIBRATION_MODULUS)) == 0
        stages = [
            CountVectorizer(
                inputCol="terms", outputCol="features", binary=True, vocabSize=MAX_TERMS
            ),
            LogisticRegression(
                family="multinomial",
                regParam=REG_PARAM,
                standardization=False,
                maxIter=MAX_ITERATIONS,
            ),
        ]
        classifier = Pipeline(stages=stages).fit(labelled.where(~is_holdout))
        holdout_predictions = classifier.transform(labelled.where(is_holdout))
        return LicenceModel(families, classifier, *_calibrate(holdout_predictions))


def _calibrate(predictions: DataFrame) -> tuple[float, float]:
    """Grid-search for the temperature and unknown-class bias that minimise log loss."""
    table = predictions.select(
        "label", vector_to_array("rawPrediction").alias("logits")
    ).toArrow()
    if not len(table):
        return 1.0, 0.0
    logits = (
        table["logits"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    labels = table["label"].to_numpy().astype(int)

    def compute_loss(params: tuple[float, float]) -> float:
        adjusted_logits = logits / params[0]
        adjusted_logits[:, 0] += params[1]
        true_class_logits = adjusted_logits[np.arange(len(labels)), labels]
        return np.mean(np.logaddexp.reduce(adjusted_logits, axis=1) - true_class_logits)

    return min(
        ((float(t), float(b)) for t in TEMPERATURES for b in UNKNOWN_BIASES),
        key=compute_loss,
    )


def find_notices(
    docs: DataFrame, model: LicenceModel, templates: DataFrame
) -> DataFrame:
    """Return one row for each paragraph in `docs` that is classified as a known licence family.

    The columns are `doc_id`, `paragraph` (zero-based), `text`, `family`, `probability`, `template`
    (the family's best match), `similarity` (the fraction of that template's unigrams and bigrams
    found in the paragraph) and `confirmed`. Similarity ties go to the longest template. A family
    with no template is never confirmed. Null or empty texts and empty input produce no rows.
    Duplicate rows and rows with a null id are processed normally. Other input columns are ignored.
    """
    exploded = F.posexplode(F.split(sanitised_text(), PARAGRAPH_BREAK)).alias(
        "paragraph", "text"
    )
    known_words = model.known_words()
    # Skip vectorising paragraphs with no known word: a zero vector is classified as unknown anyway.
    has_feature = F.exists(
        _tokenize(F.col("text")), lambda word: word.isin(known_words)
    )
    paragraphs = docs.select("doc_id", exploded).where(has_feature)
    classified = model.classify(
        with_column_evaluated_once(paragraphs, "terms", _extract_terms(F.col("text")))
    )

    template_struct = F.struct("text", _extract_terms(F.col("text")).alias("terms"))
    family_templates = templates.groupBy("family").agg(
        F.collect_set(template_struct).alias("wordings")
    )

    def score_template(template: Column) -> Column:
        n_terms = F.size(template["terms"])
        n_shared = F.size(F.array_intersect(template["terms"], "terms"))
        containment = F.try_divide(n_shared, n_terms).alias("share")
        return F.struct(containment, n_terms, template["text"].alias("text"))

    notices = classified.where(F.col("family") != UNKNOWN)
    joined = lookup_join(notices, materialize(family_templates), "family")
    similarity = F.coalesce("best.share", F.lit(0.0))
    return joined.withColumn(
        "best", F.array_max(F.transform("wordings", score_template))
    ).select(
        "doc_id",
        "paragraph",
        "text",
        "family",
        "probability",
        F.col("best.text").alias("template"),
        similarity.alias("similarity"),
        (similarity >= MIN_SIMILARITY).alias("confirmed"),
    )


def summarise_document_licences(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Aggregate `find_notices` output to one row per distinct `doc_id`, including null.

    `licence`, `probability`, `similarity` and `confirmed` come from the best notice, ranked by
    confirmation and then probability. Documents with no notice get an unknown licence. `families`
    is a sorted, comma-separated list of all confirmed families.
    """
    summary = notices.groupBy(F.struct("doc_id").alias("id")).agg(
        F.max(F.struct("confirmed", "probability", "similarity", "family")).alias(
            "best"
        ),
        F.collect_set(F.when(F.col("confirmed"), F.col("family"))).alias("families"),
    )
    ids = docs.select(F.struct("doc_id").alias("id")).distinct()
    return ids.join(summary, "id", "left").select(
        "id.doc_id",
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("licence"),
        "best.probability",
        "best.similarity",
        F.coalesce("best.confirmed", F.lit(False)).alias("confirmed"),
        F.concat_ws(",", F.sort_array("families")).alias("families"),
    )


def _tokenize(text: Column) -> Column:
    return extract_matches(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")), WORD_PATTERN
    )


def _extract_terms(text: Column) -> Column:
    """Return the distinct unigrams and bigrams, excluding those made up only of stop words."""
    stop_pattern = "|".join(STOP_WORDS)
    terms = let(
        _tokenize(text), lambda words: F.array_union(words, word_ngrams(words, 2))
    )
    return F.filter(
        terms, lambda term: ~term.rlike(f"^({stop_pattern})( ({stop_pattern}))?$")
    )
