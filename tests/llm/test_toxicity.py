"""Test the toxicity classifier chain on held-out labels and synthetic categories."""

import numpy as np

from casework.llm import queries, toxicity
from casework.llm.logistic import DesignMatrix, fit_logistic, sigmoid
from casework.sources.tables import read_table, create_small_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose
from tests.made_up import get_dataset_dir


def test_detects_toxic_documents_in_held_out_set(spark):
    tables_dir = get_dataset_dir("sf0.1")
    scores = queries.toxicity_scores(spark, tables_dir).where("held_out")
    labelled_scores = scores.join(read_table(spark, tables_dir, "labels"), "doc_id")
    actual, predicted = np.array(
        collect_sorted_rows(labelled_scores, "toxic", "is_toxic"), bool
    ).T
    assert predicted[actual].mean() >= 0.8
    assert predicted[~actual].mean() <= 0.005


def test_chain_uses_upstream_predictions_and_scores_edge_cases(spark):
    keywords = {0: "", 1: "grumble", 2: "snarl", 3: ""}
    rows = [(i, f"{prose(i, 30)} {keywords[i % 4]}") for i in range(240)]
    labels = [(i, int(i % 4 == 1), 0, int(i % 4 in (1, 2))) for i in range(240)]
    labels += [labels[1], (None, 1, 1, 1), (3, None, 1, 1), (999, 1, 1, 1)]
    labels_df = create_small_df(
        spark, labels, "doc_id long, rude int, never int, toxic int"
    )
    categories = labels_df.columns[1:]

    examples = toxicity.build_labelled_examples(
        documents(spark, rows), labels_df, categories
    )
    chain = toxicity.fit_classifier_chain(examples, categories, folds=2)
    rude_weight = chain.links[-1].weights[-2]
    assert rude_weight > 0

    test_rows = [(1, "Grumble!"), (2, f"{prose(7, 20_000)} SNARL"), *EDGE_CASE_ROWS]
    scores = chain.score_documents(documents(spark, test_rows))
    predictions = [
        (doc_id, *(prob > 0.5 for prob in probs))
        for doc_id, *probs in collect_sorted_rows(scores)
    ]
    expected = [
        (doc_id, doc_id == 1, False, doc_id in (1, 2)) for doc_id, _ in test_rows
    ]
    assert predictions == sort_rows(expected)


def test_downstream_classifier_trains_on_out_of_fold_predictions(spark, monkeypatch):
    # A predictive word needs two rude examples and occurs in only two, so none generalises across folds.
    rows = [([f"own{i}", f"pair{i // 2}"], (int(i < 20),) * 2) for i in range(400)]
    examples = create_small_df(
        spark, rows, "words array<string>, labels struct<rude: int, toxic: int>"
    )
    fit_calls = []

    def fit_logistic_spy(design, *args):
        fit_calls.append((design, args[0], fit_logistic(design, *args)))
        return fit_calls[-1][2]

    monkeypatch.setattr(toxicity, "fit_logistic", fit_logistic_spy)
    toxicity.fit_classifier_chain(examples, ["rude", "toxic"])
    design, labels, weights = fit_calls[toxicity.NUM_FOLDS]
    assert sigmoid(design.times(weights))[labels == 1].min() > 0.5
    assert fit_calls[-1][0].dense[:, -1].max() < 0.2


def test_fit_logistic_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    binary_features = rng.random((300, 20)) < 0.2
    dense_features = rng.normal(size=(300, 2))
    labels = binary_features[:, 0] | (dense_features[:, 0] > 1)
    train_mask = np.arange(300) < 200
    weights = fit_logistic(
        DesignMatrix(*np.nonzero(binary_features), 20, dense_features),
        labels,
        train_mask,
        0.1,
    )
    train_features = np.hstack([binary_features, dense_features])[train_mask]
    gradient = (
        sigmoid(train_features @ weights) - labels[train_mask]
    ) @ train_features + 0.1 * weights
    assert np.abs(gradient).max() < 1e-4
