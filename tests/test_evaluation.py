"""Tests for model evaluation metrics against hand-computed results."""

import numpy as np
import pytest

from platewatch.models import evaluation
from platewatch.plans.evaluation import approx_roc_auc, model_comparison
from tests.support import make_table, pairwise_auc, values


def make_scored_cases(spark, pairs):
    rows = [
        {"true_label": label, "probability": probability}
        for label, probability in pairs
    ]
    return make_table(spark, "scored_cases", rows)


def test_metrics_and_roc_curve_match_hand_computed_values(spark):
    cases_df = make_scored_cases(spark, [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)])
    metrics = (
        evaluation.evaluate(cases_df)
        .select(*evaluation.METRIC_NAMES, "roc_auc")
        .first()
    )
    assert metrics == pytest.approx((0.75, 1, 0.5, 2 / 3, 0.875))
    roc_columns = ("threshold", "false_positive_rate", "true_positive_rate")
    assert values(evaluation.roc_curve(cases_df), *roc_columns, by="point_no") == [
        (None, 0, 0),
        (0.8, 0, 0.5),
        (0.4, 0.5, 1),
        (0.1, 1, 1),
    ]


def test_missing_positive_class_gives_zero_scores_and_null_auc(spark):
    cases_df = make_scored_cases(spark, [(0, 0.5), (0, 0.0)])
    metrics = (
        evaluation.evaluate(cases_df)
        .select(*evaluation.METRIC_NAMES, "roc_auc")
        .first()
    )
    assert metrics == (1, 0, 0, 0, None)
    assert evaluation.approximate_roc_auc(cases_df).collect() == [("a", 0, 2, None)]
    confusion_df = evaluation.confusion_matrix(cases_df)
    roc_df = evaluation.roc_curve(cases_df)
    assert values(confusion_df, "case_count", by=["actual", "predicted"]) == [
        0,
        0,
        0,
        2,
    ]
    assert values(roc_df, "true_positive_rate", by="point_no") == [0, None, None]


def test_approximate_auc_is_close_to_exact_on_prediction_log(spark, data_dir):
    comparison_df = approx_roc_auc(spark, data_dir).join(
        model_comparison(spark, data_dir), "model_name"
    )
    models = comparison_df.collect()
    assert len(models) == 3
    for model in models:
        assert model.failed_cases + model.passed_cases == model.case_count
        assert model.approx_auc == pytest.approx(model.roc_auc, abs=0.002)


@pytest.mark.parametrize("size", [7, 5000])
def test_approximate_auc_is_close_to_exact_for_tightly_clustered_probabilities(
    spark, size
):
    labels = np.arange(size) % 3 // 2
    probabilities = 1 - 1e-9 * np.random.default_rng(2).random(size).round(2) / (
        1 + labels
    )
    cases_df = make_scored_cases(spark, zip(labels.tolist(), probabilities.tolist()))
    estimate = evaluation.approximate_roc_auc(cases_df).first().approx_auc
    assert estimate == pytest.approx(pairwise_auc(labels, probabilities), abs=0.002)
