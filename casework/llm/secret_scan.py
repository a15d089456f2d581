"""Detect and mask credentials, using a random forest to filter out false positives.

A high-recall regex finds candidates, most of which are hashes, identifiers or long words. A random
forest trained on labelled findings classifies each by its length, character transitions,
dictionary coverage, file path and context words. The fitted trees are embedded as a literal and
traversed with built-in functions, so each text is scanned and masked within its own row, with no
Python on the executors and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.llm.documents import document_key
from casework.llm.expressions import nested_literal, let, extract_matches
from casework.llm.labels import bounded_sample
from casework.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARACTERS,
    MIN_CANDIDATE_LENGTH,
    extract_candidate_features,
)
from casework.sources.storage import cached, create_scratch_folder, scratch_scope

MAX_FINDINGS = 100_000
NUM_TREES = 30
MAX_DEPTH = 10
MIN_PROBABILITY = 0.5
MASK = "[SECRET]"

_FOREST_SCHEMA = "array<array<struct<feature: int, threshold: double, low: int, high: int, share: double>>>"


@dataclass(frozen=True)
class SecretForest:
    """A random forest stored as one node list per tree, root first.

    Both child indices of a leaf point to the leaf itself.
    """

    trees: list[list[dict]]
    depth: int

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        folder: str | None = None,
        max_findings: int = MAX_FINDINGS,
    ) -> SecretForest:
        """Train on at most `max_findings` rows of `value`, `before`, `after`, `path`, `is_secret`.

        Unlabelled rows are dropped, and `ValueError` is raised if no rows remain. If `folder` is
        given, it must not exist yet, and the model is saved there for `load`.
        """
        spark = findings.sparkSession
        input_cols = [F.col(name) for name in ("value", "before", "after", "path")]
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        labelled = findings.select(*input_cols, "is_secret").where(
            F.isnotnull("is_secret")
        )
        examples = bounded_sample(labelled, max_findings).select(
            array_to_vector(extract_candidate_features(*input_cols)).alias("features"),
            F.col("is_secret").cast("double").alias("label", metadata=label_metadata),
        )
        forest = RandomForestClassifier(
            numTrees=NUM_TREES, maxDepth=MAX_DEPTH, featureSubsetStrategy="0.5", seed=42
        )
        with scratch_scope(spark), cached(examples):
            if examples.isEmpty():
                raise ValueError("there is no labelled finding to learn from")
            folder = folder or f"{create_scratch_folder(spark, 'forest')}/model"
            forest.fit(examples).save(folder)
            return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SecretForest:
        """Load a saved forest. Tree count and depth bound the number of nodes collected."""
        nodes = (
            spark.read.parquet(f"{folder}/data")
            .select("treeID", "nodeData.*")
            .collect()
        )
        trees: dict[int, list[dict]] = {}
        depths = {}
        for node in sorted(nodes, key=lambda node: (node.treeID, node.id)):
            split = {"feature": 0, "threshold": 0.0, "low": node.id, "high": node.id}
            if node.leftChild >= 0:
                split = {
                    "feature": node.split.featureIndex,
                    "threshold": node.split.leftCategoriesOrThreshold[0],
                    "low": node.leftChild,
                    "high": node.rightChild,
                }
                for child in (node.leftChild, node.rightChild):
                    depths[node.treeID, child] = (
                        depths.get((node.treeID, node.id), 0) + 1
                    )
            secret_probability = node.impurityStats[1] / sum(node.impurityStats)
            trees.setdefault(node.treeID, []).append(
                {**split, "share": secret_probability}
            )
        return cls(list(trees.values()), max(depths.values(), default=0))

    def probability(self, features: Column) -> Column:
        """Predict the secret probability for a feature array, averaged over the leaves reached."""

        def predict(features: Column) -> Column:
            def add_tree_probability(acc: Column, nodes: Column) -> Column:
                def descend(node: Column, _: Column) -> Column:
                    go_left = features[node["feature"]] <= node["threshold"]
                    return nodes[F.when(go_left, node["low"]).otherwise(node["high"])]

                leaf = F.aggregate(
                    F.array_repeat(F.lit(0), self.depth), nodes[0], descend
                )
                return acc + leaf["share"]

            return F.aggregate(
                nested_literal(self.trees, _FOREST_SCHEMA),
                F.lit(0.0),
                add_tree_probability,
            ) / len(self.trees)

        return let(features, predict)


def find_secrets(
    docs: DataFrame, forest: SecretForest, path: str | None = None
) -> DataFrame:
    """Find and classify every candidate in the full texts. `path` names the file path column.

    Returns `doc_id`, `start` (zero-based character offset), `value`, the context `before` and
    `after` it, `path`, `probability` and `is_secret`. Once reviewed and corrected, these rows can
    be used for retraining. The `MIN_PROBABILITY` threshold is inclusive. Null texts, empty texts
    and empty input produce no rows, and rows with the same id, text and path are deduplicated. A
    null path provides no signal, a null id is passed through, and other columns are ignored.
    """
    texts = docs.select(
        document_key().alias("key"), _path_or_null(path).alias("path"), "text"
    )
    candidates = _transform_candidates(
        forest,
        F.col("path"),
        lambda candidate, gap, _: candidate.withField("gap", F.length(gap)),
    )
    exploded = texts.select(
        "key", "path", F.posexplode(candidates).alias("place", "found")
    ).distinct()
    value_length = F.length("found.value")
    running_window = Window.partitionBy("key", "path").orderBy("place")
    return exploded.select(
        "key.doc_id",
        (
            F.sum(F.col("found.gap") + value_length).over(running_window) - value_length
        ).alias("start"),
        "found.value",
        "found.before",
        "found.after",
        "path",
        "found.probability",
        (F.col("found.probability") >= MIN_PROBABILITY).alias("is_secret"),
    )


def mask_secrets(
    docs: DataFrame, forest: SecretForest, path: str | None = None, mask: str = MASK
) -> DataFrame:
    """Replace each secret that `find_secrets` reports with `mask`, keeping all rows and columns.

    The rest of the text is unchanged, and null texts stay null.
    """

    def mask_candidate(candidate: Column, gap: Column, trailing_text: Column) -> Column:
        is_secret = candidate["probability"] >= MIN_PROBABILITY
        return F.concat(
            gap, F.when(is_secret, mask).otherwise(candidate["value"]), trailing_text
        )

    segments = _transform_candidates(forest, _path_or_null(path), mask_candidate)
    return docs.withColumn("text", F.coalesce(F.array_join(segments, ""), "text"))


def _path_or_null(column: str | None) -> Column:
    return (F.col(column) if column else F.lit(None)).cast("string")


def _transform_candidates(
    forest: SecretForest,
    path: Column,
    transform_fn: Callable[[Column, Column, Column], Column],
) -> Column:
    """Apply `transform_fn(candidate, gap, trailing_text)` to each scored candidate in `text`.

    Returns an array, or null if there are no candidates. `gap` is the text since the previous
    candidate. `trailing_text` is the remaining text for the last candidate, and empty otherwise.
    """
    text = F.col("text")

    def transform_matches(values: Column, gaps: Column) -> Column:
        def score_and_transform(context: Column, index: Column) -> Column:
            value = values[index]
            before = context["before"]
            after = context["after"]
            features = extract_candidate_features(value, before, after, path)
            scored = F.struct(
                value.alias("value"),
                before.alias("before"),
                after.alias("after"),
                forest.probability(features).alias("probability"),
            )
            trailing_text = F.when(
                index == F.size(values) - 1, gaps[index + 1]
            ).otherwise("")
            return let(
                scored,
                lambda candidate: transform_fn(candidate, gaps[index], trailing_text),
            )

        return F.transform(_extract_contexts(values, gaps), score_and_transform)

    return let(
        extract_matches(text, CANDIDATE_PATTERN),
        lambda values: F.when(
            F.size(values) > 0,
            let(
                F.split(text, CANDIDATE_PATTERN),
                lambda gaps: transform_matches(values, gaps),
            ),
        ),
    )


def _extract_contexts(values: Column, gaps: Column) -> Column:
    """Extract up to `CONTEXT_CHARACTERS` of text `before` and `after` each candidate.

    Contexts include other candidates and are assembled from the adjacent gaps and candidates.
    Taking substrings by offset would rescan the text from the start for every candidate.
    """
    width = F.lit(CONTEXT_CHARACTERS)
    max_neighbours = math.ceil(CONTEXT_CHARACTERS / MIN_CANDIDATE_LENGTH)

    def build_context(_: Column, index: Column) -> Column:
        preceding = [
            F.get(array, index + offset)
            for offset in range(-max_neighbours, 0)
            for array in (gaps, values)
        ]
        following = [
            F.get(array, index + offset)
            for offset in range(1, max_neighbours + 1)
            for array in (gaps, values)
        ]
        return F.struct(
            F.right(F.concat_ws("", *preceding, gaps[index]), width).alias("before"),
            F.left(F.concat_ws("", *following), width).alias("after"),
        )

    return F.transform(values, build_context)
