"""Churn risk jobs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from subtide.learning.batched import fit_logistic_precise
from subtide.learning.metrics import ranking_quality
from subtide.operators.frames import union_all
from subtide.plans.billing import mrr
from subtide.plans.churn import (
    drift,
    experiments,
    features,
    outreach,
    release,
    scoring,
    snapshots,
)
from subtide.plans.churn.features import LABEL, PREDICTORS
from subtide.plans.churn.scoring import DEFAULT_WEIGHTS
from subtide.plans.totals import compute_revenue_totals
from subtide.reporting import log_table
from subtide.settings import AS_OF, BAND_LIMITS, HISTORY_START
from subtide.sources.crm import Crm
from subtide.sources.schemas import CUSTOMERS, REVENUE, RISK_SCORES, SUBSCRIPTIONS
from subtide.storage.scratch import cached, materialize, staged
from subtide.storage.warehouse import Warehouse

# The two quarter ends before the default observation date.
YEAR_END = date(2023, 12, 31)
QUARTER_END = date(2024, 3, 31)

SCORE_HISTORY = "churn_score_history"


def _load_validated_crm(spark: SparkSession, data_dir: str) -> Crm:
    return Crm(spark, data_dir).check_schemas(CUSTOMERS, SUBSCRIPTIONS, REVENUE)


def _load_profiles(crm: Crm, as_of: date) -> DataFrame:
    return features.build_profiles(
        crm.customers, crm.subscriptions, compute_revenue_totals(crm.revenue), as_of
    )


def _load_point_in_time_profiles(crm: Crm, day: date) -> DataFrame:
    return features.build_point_in_time_profiles(
        crm.customers, crm.subscriptions, crm.revenue, day
    )


def _materialize_profiles(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return materialize(_load_profiles(_load_validated_crm(spark, data_dir), as_of))


def _train_and_score(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    profiles = _materialize_profiles(spark, data_dir, as_of)
    return scoring.score(profiles, scoring.train(profiles), as_of)


def _score_with_weights(crm: Crm, weights: tuple[float, ...], as_of: date) -> DataFrame:
    return scoring.score(
        _load_profiles(crm, as_of), scoring.build_fixed_model(weights), as_of
    )


def _publish_report(
    spark: SparkSession, output_dir: str | None, name: str, rows: DataFrame
) -> None:
    log_table(name, Warehouse(spark, output_dir).publish(name, rows))


def train_and_score(
    warehouse: Warehouse, crm: Crm, totals: DataFrame, as_of: date
) -> None:
    """Train a model and write it with its validated scores and reports. The caller must commit."""
    with staged(
        crm.spark,
        features.build_profiles(crm.customers, crm.subscriptions, totals, as_of),
    ) as profiles:
        release.write_trained(warehouse, profiles, crm.customers, as_of)


def churn_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Train the churn model, assign every customer a score and risk band, and overwrite the score table.

    The model, its holdout accuracy and the customer count per band are published with the scores. Nothing
    is published unless every score is complete and matches exactly one known customer.
    """
    crm = _load_validated_crm(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    train_and_score(warehouse, crm, compute_revenue_totals(crm.revenue), as_of)
    return release.commit(warehouse).withColumn("is_holdout", features.is_holdout())


def write_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Overwrite the score table using the active model, without retraining, and return the stored table.

    If no model has been published in `output_dir`, the default weights are used and published as the
    active model, with no training rows in its metrics.
    """
    crm = _load_validated_crm(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    with staged(spark, _load_profiles(crm, as_of)) as profiles:
        if release.MODEL not in warehouse:
            release.write_model(
                warehouse,
                scoring.build_fixed_model(),
                profiles,
                as_of,
                is_trained=False,
            )
        release.write_scores(
            warehouse, release.model_in_use(warehouse), profiles, crm.customers, as_of
        )
    return release.commit(warehouse)


def churn_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the churn model's six predictors and its label for every customer."""
    return _load_profiles(Crm(spark, data_dir), as_of).select(
        "customer_id", *PREDICTORS[:2], "is_churned", *PREDICTORS[2:]
    )


def churn_training_matrix(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return an 80/20 train/holdout split, with predictors standardised using training set statistics only."""
    return scoring.build_training_matrix(_materialize_profiles(spark, data_dir, as_of))


def churn_model_metrics(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Train the churn model on 80% of customers and evaluate its accuracy on the holdout set."""
    return scoring.compute_holdout_metrics(_train_and_score(spark, data_dir, as_of))


def risk_band_distribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the customers in each churn risk band."""
    return scoring.count_by_band(_train_and_score(spark, data_dir, as_of))


def ltv_vs_churn_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    percentile: int = outreach.PRIORITY_PERCENTILE,
) -> DataFrame:
    """Return each customer's lifetime value and churn risk, flagging high-value, high-risk accounts."""
    return outreach.priorities(_train_and_score(spark, data_dir, as_of), percentile)


def churn_risk_reasons(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    weights: tuple[float, ...] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return the predictor that increases risk the most for each active medium- or high-risk customer."""
    model = scoring.build_fixed_model(weights)
    return outreach.main_reasons(
        scoring.score(_materialize_profiles(spark, data_dir, as_of), model, as_of),
        model,
    )


def revenue_at_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    weights: tuple[float, ...] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Compute active customers' MRR and expected MRR loss per plan tier and risk band."""
    crm = Crm(spark, data_dir)
    return outreach.mrr_at_stake(
        _score_with_weights(crm, weights, as_of),
        mrr.get_mrr_as_of(crm.subscriptions, as_of),
    )


def churn_model_coefficients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Fit the churn model on all customers, publish it with its scaling parameters, and return the odds ratios.

    Use `LogisticModel.from_frame` to load the published table as a model for scoring.
    """
    with staged(
        spark, _load_profiles(_load_validated_crm(spark, data_dir), as_of)
    ) as profiles:
        model = fit_logistic_precise(profiles, PREDICTORS, LABEL)
    coefficients = Warehouse(spark, output_dir).publish(
        "churn_model_coefficients", model.to_frame(spark)
    )
    return coefficients.select("term", "mean", "deviation", "odds_ratio")


def churn_rescore_fixed_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    weights: tuple[float, ...] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Assign scores and risk bands without training. `weights` holds the intercept, then one weight per predictor."""
    scored = _score_with_weights(Crm(spark, data_dir), weights, as_of)
    return scored.select(
        "customer_id",
        "churn_probability",
        "churn_risk_score",
        "risk_band",
        "scored_date",
    )


def churn_score_calibration(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    weights: tuple[float, ...] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Compare model scores with observed churn at every threshold, to help choose the risk band limits."""
    return scoring.compute_calibration(
        _score_with_weights(Crm(spark, data_dir), weights, as_of)
    )


def risk_band(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    weights: tuple[float, ...] = DEFAULT_WEIGHTS,
    limits: tuple[int, ...] = BAND_LIMITS,
) -> DataFrame:
    """Return each score's risk band under `limits` and its customer count, to evaluate alternative thresholds."""
    return scoring.build_band_table(
        _score_with_weights(Crm(spark, data_dir), weights, as_of), limits
    )


def risk_band_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier: date = QUARTER_END,
    as_of: date = AS_OF,
    weights: tuple[float, ...] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Score customers on two dates and count the transitions between risk bands.

    The scores overwrite those dates' partitions in the history table. Other partitions are unchanged.
    """
    crm = _load_validated_crm(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    model = scoring.build_fixed_model(weights)
    score_dates = sorted({earlier, as_of})
    scores = union_all(
        scoring.score(_load_point_in_time_profiles(crm, day), model, day)
        for day in score_dates
    )
    warehouse.replace_partitions(
        SCORE_HISTORY,
        scores.select(*RISK_SCORES.columns),
        "scored_date",
        emptied=score_dates,
    )
    warehouse.commit()
    return scoring.compute_band_migration(warehouse.read(SCORE_HISTORY), earlier, as_of)


def churn_feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = HISTORY_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish point-in-time features for each month end, labelled with churn over the next 90 days."""
    crm = _load_validated_crm(spark, data_dir)
    snapshot_dates = snapshots.get_snapshot_dates(first_day, as_of)
    snapshots_df = snapshots.build_feature_snapshots(
        crm.customers, crm.subscriptions, crm.revenue, snapshot_dates
    )
    return Warehouse(spark, output_dir).publish(
        "churn_feature_snapshots", snapshots_df, partition_by="snapshot_date"
    )


def churn_feature_drift(
    spark: SparkSession,
    data_dir: str,
    earlier: date = YEAR_END,
    later: date = QUARTER_END,
) -> DataFrame:
    """Measure each predictor's distribution drift between two dates, to detect when retraining is needed."""
    crm = Crm(spark, data_dir)
    snapshots_df = snapshots.build_feature_snapshots(
        crm.customers, crm.subscriptions, crm.revenue, [earlier, later]
    )
    return drift.compute_stability_index(snapshots_df, earlier, later)


def churn_model_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_day: date = YEAR_END,
    test_day: date = QUARTER_END,
) -> DataFrame:
    """Run an out-of-time backtest: train on the `train_day` snapshot and predict on the `test_day` snapshot.

    Ranking metrics against the subsequently observed churn are published as `churn_backtest_quality`.
    """
    crm = _load_validated_crm(spark, data_dir)
    snapshots_df = snapshots.build_feature_snapshots(
        crm.customers, crm.subscriptions, crm.revenue, [train_day, test_day]
    )
    predictions = experiments.backtest(materialize(snapshots_df), train_day, test_day)
    ranking_metrics = ranking_quality(
        predictions, "churn_probability", snapshots.OUTCOME
    )
    _publish_report(spark, output_dir, "churn_backtest_quality", ranking_metrics)
    return predictions


def churn_model_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    candidates: tuple[float, ...] = experiments.C_CANDIDATES,
) -> DataFrame:
    """Tune the regularisation strength with five-fold cross-validation and return out-of-fold probabilities.

    Each candidate's mean log loss is published as `churn_penalty_trials`.
    """
    predictions, trials = experiments.cross_validate(
        _materialize_profiles(spark, data_dir, as_of), candidates
    )
    _publish_report(spark, output_dir, "churn_penalty_trials", trials)
    return predictions


def churn_model_per_plan(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit a churn model for each plan tier and score the tier's customers with it."""
    return experiments.predict_per_plan(_materialize_profiles(spark, data_dir, as_of))


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    segments: int = experiments.SEGMENTS,
) -> DataFrame:
    """Cluster customers by behaviour for retention campaigns, and publish sizes and centroids as `segment_centres`."""
    assignments, centroids = experiments.segment(
        _materialize_profiles(spark, data_dir, as_of), segments
    )
    _publish_report(spark, output_dir, "segment_centres", centroids)
    return assignments


def churn_model_promotion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: tuple[date, ...] = (YEAR_END, AS_OF),
    min_gain: float = release.MIN_GAIN,
    as_of: date = AS_OF,
) -> DataFrame:
    """Retrain on each scheduled date, and promote the new model only if it outperforms the active model.

    After each review, the active model scores all customers on the later of `as_of` and the last scheduled date.
    Dates already reviewed are skipped, so an interrupted run can resume. Returns the decision log.
    """
    crm = _load_validated_crm(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    score_date = max([as_of, *schedule])
    with cached(_load_profiles(crm, score_date)) as all_profiles:
        rescore = partial(
            release.write_scores,
            warehouse,
            profiles=all_profiles,
            customers=crm.customers,
            as_of=score_date,
        )
        for day in sorted(schedule):
            if not release.is_reviewed(warehouse, day):
                with staged(spark, _load_point_in_time_profiles(crm, day)) as profiles:
                    release.review(warehouse, profiles, day, rescore, min_gain)
    return release.decisions(warehouse)


def churn_model_rollback(spark: SparkSession, output_dir: str) -> DataFrame:
    """Roll back the latest promotion, restoring the previous model and its scores. Returns the decision log."""
    warehouse = Warehouse(spark, output_dir)
    release.roll_back(warehouse)
    return release.decisions(warehouse)
