import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import struct

from shoptrail.llm import quality, queries
from shoptrail.llm.rule_ensemble import fit_rule_ensemble, holds, fit_lasso_logistic
from tests.builders import make_df, collect_sorted_rows
from tests.llm.samples import documents, random_text, with_conflicting_columns


def labels(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id long, quality int", rows))


@pytest.fixture(scope="module")
def corpus():
    """Synthetic (doc_id, text, quality) rows in which every fourth text is deliberately low quality."""
    rng = random.Random(1)
    texts = [random_text(rng, 60) for _ in range(120)]
    return [
        (n, text, 1) if n % 4 else (n, text.upper().replace(" ", "!! "), 0)
        for n, text in enumerate(texts)
    ]


def test_held_out_recall_is_high_for_both_classes(spark, data_root):
    scores_df = queries.quality_scores(spark, f"{data_root}/sf0.1")
    labeled_rows = collect_sorted_rows(
        scores_df.join(
            queries.read_table(spark, f"{data_root}/sf0.1", "labels"), "doc_id", "left"
        )
    )
    assert (
        len(labeled_rows)
        == queries.read_table(spark, f"{data_root}/sf0.1", "documents").count()
    )
    for doc_id, held_out, score, predicted, *_ in labeled_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label in (0, 1):
        assert (
            np.mean(
                [row[3] == label for row in labeled_rows if row[1] and row[4] == label]
            )
            >= 0.95
        )


def test_training_ignores_held_out_and_invalid_labels(spark, corpus):
    docs_df = documents(
        spark,
        [row[:2] for row in corpus]
        + [corpus[1][:2], (500, "a"), (501, "b"), (None, "c")],
    )
    true_labels = [(doc_id, label) for doc_id, _, label in corpus]
    flipped_labels = [
        (n, label if zlib.crc32(str(n).encode()) % 5 else 1 - label)
        for n, label in true_labels
    ]
    invalid_labels = [
        (500, None),
        (500, 7),
        (501, 0),
        (501, 1),
        (None, 1),
        (999, 0),
        true_labels[1],
    ]
    model = quality.train_quality_model(docs_df, labels(spark, true_labels))
    assert model.weights
    assert (
        quality.train_quality_model(
            docs_df.repartition(5), labels(spark, flipped_labels + invalid_labels)
        )
        == model
    )


def test_scores_all_documents_and_filters_without_modifying_rows(spark, corpus):
    docs_df = documents(spark, [row[:2] for row in corpus])
    model = quality.train_quality_model(
        docs_df, labels(spark, [row[::2] for row in corpus]), max_training_rows=50
    )
    filtered_df = quality.filter_by_min_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "score") == [
        (n, text, "other") for n, text, label in corpus if label
    ]

    edge_case_rows = [(None, ""), (1, None), (1, None), (2, corpus[1][1] * 3000)]
    scores = [
        score
        for _, score in collect_sorted_rows(
            quality.score_documents(documents(spark, edge_case_rows), model)
        )
    ]
    assert (
        len(scores) == 4
        and scores[0] == scores[1] == scores[2]
        and all(0 <= score <= 1 for score in scores)
    )


@pytest.mark.parametrize(
    ("marks", "score"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4), ([(1, 0)], 1 / 3)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, marks, score
):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    model = quality.train_quality_model(docs_df, labels(spark, marks))
    assert collect_sorted_rows(quality.score_documents(docs_df, model)) == [
        (1, pytest.approx(score)),
        (2, pytest.approx(score)),
    ]
    assert quality.score_documents(documents(spark, []), model).isEmpty()


def test_text_statistics_match_hand_computed_values(spark):
    actual = (
        documents(spark, [(1, "Go go go, 42!\n\nfine fine")])
        .select(quality.compute_text_statistics())
        .first()[0]
    )
    assert tuple(actual) == pytest.approx(
        (6, 4, 3, 5 / 6, 1, 4 / 6, 1 / 6, 1 / 24, 2 / 24, 1 / 24, 1 / 24)
    )


def test_rule_ensemble_learns_sparse_conjunction_and_spark_matches_numpy(spark):
    features = dict(zip("abcd", np.random.default_rng(2).random((4, 2000))))
    targets = ((features["a"] > 0.5) & (features["b"] <= 0.6)).astype(float)
    model = fit_rule_ensemble(features, targets)
    margins = model.intercept + sum(
        weight * holds(rule, features) for rule, weight in model.weights.items()
    )
    assert np.mean((margins > 0) == targets) > 0.99 and len(model.weights) < 20
    assert "a >" in str(model) or "a <=" in str(model)

    features_df = make_df(
        spark,
        "n int, a double, b double, c double, d double",
        zip(range(2000), *features.values()),
    )
    predictions = collect_sorted_rows(
        features_df.select("n", model.probability(struct("*")))
    )
    np.testing.assert_allclose(
        [probability for _, probability in predictions], 1 / (1 + np.exp(-margins))
    )


def test_lasso_satisfies_kkt_conditions():
    rng, penalty = np.random.default_rng(3), 0.01
    design_matrix = np.vstack([np.ones(1500), rng.random((30, 1500)) < 0.4])
    targets = (
        rng.random(1500)
        < 1 / (1 + np.exp(1 - 2 * design_matrix[1] + 3 * design_matrix[2]))
    ).astype(float)
    weights = fit_lasso_logistic(design_matrix, targets, penalty)
    gradient = (
        design_matrix @ (1 / (1 + np.exp(-weights @ design_matrix)) - targets) / 1500
    )
    active_set = np.flatnonzero(weights[1:]) + 1
    assert {1, 2} <= set(active_set) and len(active_set) < 10
    assert abs(gradient[0]) < 1e-3 and np.abs(gradient).max() < penalty + 1e-3
    np.testing.assert_allclose(
        gradient[active_set], -penalty * np.sign(weights[active_set]), atol=1e-3
    )
