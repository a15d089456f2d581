"""Quality rules with adaptive thresholds per language and source, using only built-in functions.

No fixed threshold suits every group: German words are long, and source code is full of symbols.
Each signal is summarised in a quantile sketch per language and source, and a document fails if it
is an outlier under its group's interquartile range (IQR) bounds. Unlike a fixed percentile cutoff,
these bounds remove nothing from a clean group. Groups with too few documents fall back to the
merged sketches of their language, and then to those of the whole corpus, regardless of its size.

Words are runs of characters other than ASCII whitespace. Text metrics are computed map-side, and
only the counts are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm import sketch
from casework.llm.documents import document_key, sanitised_text, exclude_keys
from casework.llm.expressions import let, extract_matches, word_ngrams
from casework.operators.skew import lookup_join
from casework.sources.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# Base rules, applied to every group.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Bounds lie this many interquartile ranges beyond the quartiles (Tukey's "far out" fences).
IQR_MULTIPLIER = 3.0
MIN_GROUP_DOCUMENTS = 100

# The broadest scope. It has no fallback, so it gets bounds regardless of its size.
CORPUS_SCOPE = "[]"

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts with an upper bound, and also a lower bound if `is_two_sided`.

    The IQR is floored at `min_range`, because in most groups of prose both quartiles are zero for
    some signals, and a single symbol should not cause a document to be dropped.
    """

    name: str
    numerator: str
    denominator: str
    min_range: float
    is_two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.5, is_two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.03),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.05),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.08),
)


def evaluate_quality_rules(
    docs: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `BASE_COUNTS`, `base_failed`, `kept` and `failed_signals` for each row.

    Documents also need `lang` and `source`, where null is treated as a regular value. Null, empty
    and blank texts have no words and fail the base rules. Duplicate rows are evaluated and counted
    individually. Bounds are inclusive. A source or language needs `min_group_size` documents to
    get its own bounds; the corpus needs only one. Other columns are ignored, and empty input
    returns no rows.
    """
    return _compute_rule_results(docs, iqr_multiplier, min_group_size).select(
        "key.doc_id", *BASE_COUNTS, "base_failed", "kept", "failed_signals"
    )


def filter_by_quality_rules(
    docs: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Filter to the rows that pass `evaluate_quality_rules`, preserving all columns."""
    results = _compute_rule_results(docs, iqr_multiplier, min_group_size)
    return exclude_keys(docs, results, results.where(~F.col("kept")))


def _compute_rule_results(
    docs: DataFrame, iqr_multiplier: float, min_group_size: int
) -> DataFrame:
    metrics = materialize(compute_text_metrics(docs))
    return apply_iqr_bounds(
        metrics,
        compute_iqr_bounds(
            build_signal_sketches(metrics), iqr_multiplier, min_group_size
        ),
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return `key`, `lang`, `source`, counts over the full text and `base_failed` for each row.

    `word_chars` counts the code points in words. `n_dup_lines` counts the non-blank lines that
    duplicate an earlier line. `n_repeat_words` counts the words covered by any 8-gram that occurs
    more than once in the text, including its first occurrence.
    """
    texts = docs.select(
        document_key().alias("key"), "lang", "source", sanitised_text().alias("text")
    )
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_counts(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(
                word_ngrams(words, REPEAT_WINDOW), _count_repeated_words
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in count_exprs.items())
        )

    counts = let(
        extract_matches(text, WORD_PATTERN),
        lambda words: let(lines, lambda non_blank: build_counts(words, non_blank)),
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    metrics = texts.select("key", "lang", "source", F.inline(F.array(counts)))
    return metrics.withColumn("base_failed", base_failed)


def _count_repeated_words(ngrams: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Most texts have no duplicates, so a distinct check short-circuits them. For the rest, sorting
    makes duplicates adjacent.
    """

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before, after = (
                F.get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == before) | (entry["window"] == after)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        word_counts = F.transform(
            positions,
            lambda pos, index: F.least(
                F.get(positions, index + 1) - pos, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    indexed = F.transform(
        ngrams,
        lambda ngram, index: F.struct(ngram.alias("window"), index.alias("place")),
    )
    has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
    positions = let(F.sort_array(indexed), find_duplicate_positions)
    return F.when(has_duplicates, let(positions, count_covered_words)).otherwise(0)


def build_signal_sketches(metrics: DataFrame) -> DataFrame:
    """Build a sketch per `lang`, `source` and `signal` from the rows that pass the base rules.

    Sketches from earlier batches can be stored and unioned with these before `compute_iqr_bounds`.
    """
    values = F.create_map(
        *(part for signal in SIGNALS for part in (F.lit(signal.name), signal.value))
    )
    signals = metrics.where(~F.col("base_failed")).select(
        "lang", "source", F.explode(values).alias("signal", "value")
    )
    return sketch.build_sketches(signals, ["lang", "source", "signal"], "value")


def compute_iqr_bounds(
    sketches: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute `fences.<signal>.low` and `.high` per `scope`.

    Includes the corpus scope and every scope with at least `min_group_size` documents.
    """
    group_cols = ["scope", "signal"]
    merged = sketch.merge_sketches(
        sketches.withColumn("scope", F.explode(_scope_keys())), group_cols
    )
    quartiles = sketch.estimate_quantiles(
        merged, group_cols, {"lower": 0.25, "upper": 0.75}
    )

    def build_bounds(signal: QualitySignal) -> Column:
        matches_signal = F.col("signal") == signal.name
        q1, q3 = (
            F.max(F.when(matches_signal, F.col(name))) for name in ("lower", "upper")
        )
        margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(signal.min_range))
        low = q1 - margin if signal.is_two_sided else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(
            signal.name
        )

    return (
        quartiles.where(
            (F.col("count") >= min_group_size) | (F.col("scope") == CORPUS_SCOPE)
        )
        .groupBy("scope")
        .agg(F.struct(*map(build_bounds, SIGNALS)).alias("fences"))
    )


def apply_iqr_bounds(metrics: DataFrame, bounds_by_scope: DataFrame) -> DataFrame:
    """Join materialized metrics to their most specific bounds; add `failed_signals` and `kept`."""
    group_key = _scope_keys()[0].alias("group")
    candidate_scopes = (
        metrics.select("lang", "source")
        .distinct()
        .select(group_key, F.posexplode(_scope_keys()).alias("width", "scope"))
    )
    bounds_by_group = (
        lookup_join(candidate_scopes, materialize(bounds_by_scope), "scope", "inner")
        .groupBy("group")
        .agg(F.min_by("fences", "width").alias("fences"))
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        bounds = F.col("fences")[signal.name]
        return F.when(~signal.value.between(bounds["low"], bounds["high"]), signal.name)

    return (
        lookup_join(
            metrics.select("*", group_key), materialize(bounds_by_group), "group"
        )
        .withColumn("failed_signals", F.concat_ws(",", *map(flag_outlier, SIGNALS)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("failed_signals") == ""))
        .drop("group", "fences")
    )


def _scope_keys() -> Column:
    """Return a row's scope keys, most specific first: language and source, language, corpus."""
    language = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    group_keys = F.to_json(F.array(language, source)), F.to_json(F.array(language))
    return F.array(*group_keys, F.lit(CORPUS_SCOPE))
