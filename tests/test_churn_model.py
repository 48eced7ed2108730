"""Tests for the trained churn models against in-memory reference models that optimise the same objective."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from subtide.learning.logistic import LogisticModel
from subtide.plans.churn import jobs
from subtide.plans.churn.features import PREDICTORS, SCALED_PREDICTORS
from subtide.sources.schemas import CUSTOMERS
from subtide.storage.warehouse import Warehouse
from tests.support import models
from tests.support.compare import index_by_customer, collect_by_key, run_reference_sql
from tests.support.tables import (
    make_customer,
    make_messy_tables,
    make_payment,
    read_rows,
    make_subscription,
)


def get_risk_bands(scores: pd.Series) -> list[str]:
    return [
        "Low" if score <= 30 else "Medium" if score <= 60 else "High"
        for score in scores
    ]


@pytest.fixture(scope="module")
def features(data_dir):
    return models.load_reference_features(data_dir)


@pytest.fixture(scope="module")
def scores(spark, data_dir):
    return index_by_customer(jobs.churn_risk_scores(spark, data_dir))


@pytest.fixture(scope="module")
def optimum(features, scores):
    return models.reference_churn_probabilities(features[~scores.is_holdout], features)


def test_scores_match_reference_model_fitted_on_training_set(features, scores, optimum):
    assert scores.index.equals(features.index) and scores.notna().all().all()
    assert abs(scores.is_holdout.sum() - len(scores) / 5) <= 2 * math.sqrt(len(scores))
    assert (100 * optimum - scores.churn_risk_score).between(-0.05, 1.05).all()
    assert list(scores.risk_band) == get_risk_bands(scores.churn_risk_score)
    assert set(scores.scored_date) == {date(2024, 6, 30)}


def test_metrics_are_computed_on_holdout_set(
    spark, data_dir, features, scores, optimum
):
    predicted = optimum[scores.is_holdout] > 0.5
    actual = features.label[scores.is_holdout] == 1
    assert jobs.churn_model_metrics(spark, data_dir).first().asDict() == {
        "train_rows": (~scores.is_holdout).sum(),
        "test_rows": scores.is_holdout.sum(),
        "true_positives": (predicted & actual).sum(),
        "false_positives": (predicted & ~actual).sum(),
        "true_negatives": (~predicted & ~actual).sum(),
        "false_negatives": (~predicted & actual).sum(),
        "accuracy": pytest.approx((predicted == actual).mean()),
    }


def test_risk_band_counts_match_scores(spark, data_dir, scores):
    expected = {
        band: (scores.risk_band == band).sum() for band in ("Low", "Medium", "High")
    }
    assert dict(jobs.risk_band_distribution(spark, data_dir).collect()) == expected


def test_prioritises_high_risk_customers_in_top_revenue_quartile(
    spark, data_dir, scores
):
    revenue = (
        run_reference_sql("customer_ltv", data_dir)
        .df()
        .set_index("customer_id")
        .sort_index()
        .total_revenue
    )
    result = index_by_customer(jobs.ltv_vs_churn_risk(spark, data_dir))
    assert list(result.churn_risk_score) == list(scores.churn_risk_score)
    assert_allclose(result.total_revenue.astype(float), revenue)
    assert list(result.is_priority) == list(
        (scores.risk_band == "High") & (revenue >= revenue.quantile(0.75))
    )


def test_training_matrix_is_scaled_with_training_set_statistics(
    spark, data_dir, features, scores
):
    matrix = index_by_customer(jobs.churn_training_matrix(spark, data_dir))
    x = models.predictor_matrix(features)
    assert list(matrix.is_holdout) == list(scores.is_holdout) and list(
        matrix.label
    ) == list(features.label)
    assert_allclose(
        matrix[list(SCALED_PREDICTORS)],
        models.standardise(x, x[~matrix.is_holdout]),
        atol=1e-9,
    )


def test_coefficients_match_reference_and_are_saved(
    spark, data_dir, features, output_dir
):
    terms = collect_by_key(
        jobs.churn_model_coefficients(spark, data_dir, output_dir), "term"
    )
    x = models.predictor_matrix(features)
    expected = models.fit_logistic_regression(
        models.standardise(x, x), features.label.to_numpy()
    )
    assert_allclose(
        [terms[name].odds_ratio for name in ("intercept", *PREDICTORS)],
        np.exp(expected),
        rtol=1e-6,
    )
    assert_allclose(
        [terms[name][1:3] for name in PREDICTORS],
        np.column_stack([x.mean(axis=0), x.std(axis=0)]),
    )
    assert terms["intercept"][1:3] == (None, None)

    saved_model = LogisticModel.from_frame(
        Warehouse(spark, output_dir).read("churn_model_coefficients")
    )
    assert_allclose([saved_model.intercept, *saved_model.weights], expected, atol=1e-6)


def test_cross_validation_selects_penalty_with_lowest_log_loss(
    spark, data_dir, features, output_dir
):
    result = index_by_customer(
        jobs.churn_model_cross_validation(spark, data_dir, output_dir)
    )
    fold_masks = [result.fold == fold for fold in range(5)]
    out_of_fold_probs = {
        c: pd.concat(
            [
                models.reference_churn_probabilities(
                    features[~mask], features[mask], c=c
                )
                for mask in fold_masks
            ]
        ).sort_index()
        for c in (0.01, 1.0, 100.0)
    }
    losses = {
        c: -np.log(abs(1 - features.label - p.clip(1e-15, 1 - 1e-15))).mean()
        for c, p in out_of_fold_probs.items()
    }
    best_c = min(losses, key=losses.get)

    assert all(
        abs(mask.sum() - len(result) / 5) <= 2 * math.sqrt(len(result))
        for mask in fold_masks
    )
    assert set(result.best_c) == {best_c}
    assert_allclose(result.churn_probability, out_of_fold_probs[best_c], atol=1e-6)
    trials_df = Warehouse(spark, output_dir).read("churn_penalty_trials")
    assert dict(trials_df.select("c", "mean_log_loss").collect()) == pytest.approx(
        losses, abs=1e-6
    )


def test_each_tier_is_scored_by_its_own_model(spark, data_dir, features):
    result = index_by_customer(jobs.churn_model_per_plan(spark, data_dir))
    expected_tiers = {
        row["customer_id"]: row["plan_tier"] for row in read_rows(data_dir, CUSTOMERS)
    }
    assert result.plan_tier.to_dict() == expected_tiers
    for _, tier_scores in result.groupby("plan_tier", dropna=False):
        tier_features = features.loc[tier_scores.index]
        if tier_features.label.nunique() == 1:
            assert tier_scores.churn_probability.isna().all()
        else:
            assert_allclose(
                tier_scores.churn_probability,
                models.reference_churn_probabilities(tier_features, tier_features),
                atol=1e-6,
            )


def test_per_tier_models_match_reference_with_skewed_tier_sizes(spark, export):
    rng = random.Random(0)
    tiers = ["Huge"] * 6_000 + [None] * 1_200 + [f"Small {i // 6}" for i in range(600)]
    customers = [
        make_customer(
            i,
            f"2023-{rng.randint(1, 12):02}-01",
            tier,
            "2024-03-01" if i % 3 == 0 else None,
        )
        for i, tier in enumerate(tiers)
    ]
    payments = [
        make_payment(i, i, f"2024-0{rng.randint(1, 3) + i % 3}-01", i % 97)
        for i in range(len(tiers))
    ]
    export_dir = export(customers=customers, revenue_events=payments)
    result = index_by_customer(jobs.churn_model_per_plan(spark, export_dir))
    features = models.load_reference_features(export_dir)
    assert len(result) == len(tiers)
    for _, tier_scores in result.groupby("plan_tier", dropna=False):
        tier_features = features.loc[tier_scores.index]
        assert_allclose(
            tier_scores.churn_probability,
            models.reference_churn_probabilities(tier_features, tier_features),
            atol=1e-6,
        )


def test_single_class_tier_has_null_probabilities_regardless_of_size(spark, export):
    single_class_customers = [
        make_customer(i, tier="Large" if i < 1_500 else None) for i in range(1_503)
    ]
    mixed_class_customers = [
        make_customer(2_000, tier="Mixed", churn="2024-03-01"),
        make_customer(2_001, tier="Mixed"),
    ]
    result = jobs.churn_model_per_plan(
        spark, export(customers=single_class_customers + mixed_class_customers)
    ).groupBy("plan_tier", "churn_probability")
    assert set(result.count().collect()) == {
        ("Large", None, 1_500),
        (None, None, 3),
        ("Mixed", 0.5, 2),
    }


def test_backtest_trains_on_earlier_quarter_and_scores_later_quarter(
    spark, data_dir, output_dir
):
    snapshots = (
        run_reference_sql("churn_feature_snapshots", data_dir)
        .df()
        .set_index("customer_id")
        .sort_index()
    )
    train_df, test_df = (
        snapshots[snapshots.snapshot_date == day]
        for day in ("2023-12-31", "2024-03-31")
    )
    expected = models.reference_churn_probabilities(train_df, test_df, "churned_90d")

    result = index_by_customer(jobs.churn_model_backtest(spark, data_dir, output_dir))
    assert result.churned_90d.to_dict() == test_df.churned_90d.to_dict()
    assert_allclose(result.churn_probability, expected, atol=5e-4)

    churned_probs, retained_probs = (
        expected[test_df.churned_90d == label].to_numpy() for label in (1, 0)
    )
    expected_auc = (np.sign(churned_probs[:, None] - retained_probs).mean() + 1) / 2
    metrics = Warehouse(spark, output_dir).read("churn_backtest_quality").first()
    assert metrics.roc_auc == pytest.approx(expected_auc, abs=2e-3)


def test_backtest_ignores_future_dated_and_late_arriving_rows(spark, export):
    tables = make_messy_tables(hot_rows=0)
    baseline = index_by_customer(jobs.churn_model_backtest(spark, export(**tables)))
    for customer_id in range(100):
        tables["revenue_events"].append(
            make_payment(
                90_000 + customer_id,
                customer_id,
                "2023-11-01",
                5_000,
                recorded="2024-04-01",
            )
        )
        tables["subscriptions"].append(
            make_subscription(
                90_000 + customer_id, customer_id, "2024-04-01", 0, "downgrade"
            )
        )
    assert_allclose(
        index_by_customer(jobs.churn_model_backtest(spark, export(**tables))),
        baseline,
        atol=1e-9,
    )


def test_segmentation_cost_is_close_to_reference_kmeans(
    spark, data_dir, features, output_dir
):
    x = models.predictor_matrix(features)
    points = models.standardise(x, x)
    result = index_by_customer(jobs.customer_segments(spark, data_dir, output_dir))
    assert set(result.segment) == set(range(5))

    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert_allclose(
        result.distance, distances[np.arange(len(points)), result.segment], atol=1e-9
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.99
    assert (result.distance**2).sum() <= 1.1 * models.best_kmeans_cost(points, 5)

    report = (
        Warehouse(spark, output_dir)
        .read("segment_centres")
        .orderBy("segment")
        .toPandas()
    )
    assert list(report.customer_count) == list(
        result.segment.value_counts().sort_index()
    )
    assert_allclose(
        report[list(PREDICTORS)],
        features.groupby(result.segment)[list(PREDICTORS)].mean(),
        atol=1e-6,
    )


@pytest.mark.parametrize("different", [1, 3, 5])
def test_each_distinct_point_gets_its_own_segment(spark, export, different):
    amounts = [0, 90_000_000, 1, 300, 40_000][:different]
    payments = [
        make_payment(i, i, "2024-06-30", amount) for i, amount in enumerate(amounts)
    ]
    export_dir = export(
        customers=[make_customer(customer_id) for customer_id in range(40)],
        revenue_events=payments,
    )
    result = index_by_customer(jobs.customer_segments(spark, export_dir))
    assert set(result.segment) == set(range(different))
    assert_allclose(result.distance, 0, atol=1e-12)


@pytest.mark.parametrize("job", [jobs.churn_risk_scores, jobs.customer_segments])
def test_results_are_independent_of_row_order(spark, messy, export, job):
    reversed_dir = export(
        **{name: rows[::-1] for name, rows in make_messy_tables().items()}
    )
    pd.testing.assert_frame_equal(
        index_by_customer(job(spark, reversed_dir)),
        index_by_customer(job(spark, messy)),
    )


@pytest.mark.parametrize(
    ("churn", "score", "band"), [(None, 0, "Low"), ("2024-05-01", 100, "High")]
)
def test_single_class_input_produces_constant_score(spark, export, churn, score, band):
    export_dir = export(
        customers=[make_customer(customer_id, churn=churn) for customer_id in range(20)]
    )
    assert {
        row[1:3] for row in jobs.churn_risk_scores(spark, export_dir).collect()
    } == {(score, band)}
    assert {
        row.odds_ratio
        for row in jobs.churn_model_coefficients(spark, export_dir).collect()
    } == {None}
