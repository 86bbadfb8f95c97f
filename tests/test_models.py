"""Tests for splitting, training and scoring, using a NumPy reference model and held-out loans."""

import json
import uuid
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from lendgauge.functions.reshape import create_literal_df
from lendgauge.ml import blocks, boosting, evaluation, metrics, models, scoring, split
from lendgauge.ml.features import (
    STANDARD_FEATURES,
    FeatureSpec,
    LeakageError,
    fit_preprocessor,
    build_training_sets,
)
from lendgauge.plans import modeling
from lendgauge.plans.inputs import load_book
from lendgauge.schema import MissingColumnsError
from lendgauge.sources.output import Output
from lendgauge.sources.tables import read_loans, read_table
from lendgauge.streaming.applications import stream_score_applications
from tests.comparing import collect_by_key
from tests.tables import make_application, make_df, make_loan, write_tables


class ReferenceLogisticRegression:
    """Class-balanced, L2-regularised logistic regression fitted with Newton's method."""

    def __init__(self, examples: pd.DataFrame):
        self.examples = examples
        self.slots = [(name, "") for name in STANDARD_FEATURES.numeric]
        for name in STANDARD_FEATURES.text:
            self.slots += [(name, value) for value in examples[name].dropna().unique()]
        self.slots.append(("intercept", ""))
        self.x = self.encode(examples)
        self.y = examples.label.to_numpy()
        self.weights = len(self.y) / (2 * np.bincount(self.y)[self.y])
        self.penalised = np.append(np.ones(len(self.slots) - 1), 0)
        self.best = np.zeros(len(self.slots))
        for _ in range(40):
            p = self.probability(self.x)
            gradient = (
                self.x.T @ (self.weights * (p - self.y)) + self.penalised * self.best
            )
            hessian = (self.x.T * self.weights * p * (1 - p)) @ self.x + np.diag(
                self.penalised
            )
            step = np.linalg.solve(hessian, gradient)
            self.best = min(
                (self.best - step / 2**k for k in range(8)), key=self.objective
            )

    def encode(self, pdf):
        columns = []
        for name, category in self.slots[:-1]:
            train_values = self.examples[name]
            if name in STANDARD_FEATURES.text:
                columns.append(pdf[name].fillna(min(train_values.mode())) == category)
            else:
                imputed = train_values.fillna(train_values.median())
                scaled = (
                    pdf[name].fillna(train_values.median()) - imputed.mean()
                ) / imputed.std(ddof=0)
                columns.append(scaled)
        return np.column_stack([*columns, np.ones(len(pdf))]).astype(float)

    def probability(self, x):
        return np.exp(-np.logaddexp(0, -x @ self.best))

    def objective(self, coefficients):
        margin = self.x @ coefficients
        loss = self.weights @ (np.logaddexp(0, margin) - self.y * margin)
        return loss + self.penalised @ coefficients**2 / 2


def compute_roc_auc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = labels.sum()
    u_statistic = ranks[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def load_training_examples(spark, data_dir):
    return STANDARD_FEATURES.examples(read_loans(spark, data_dir))


@pytest.fixture(scope="module", params=["medium_data", "messy_data"])
def solved(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, ReferenceLogisticRegression(
        load_training_examples(spark, data_dir).toPandas()
    )


def test_coefficients_minimise_objective(spark, solved):
    data_dir, reference = solved
    fitted = collect_by_key(
        modeling.logistic_coefficients(spark, data_dir), "feature", "category"
    )
    assert fitted.keys() == set(reference.slots)
    coefficients = np.array([fitted[slot].coefficient for slot in reference.slots])
    assert reference.objective(coefficients) <= reference.objective(reference.best) * (
        1 + 1e-5
    )


def test_scores_match_reference_model_including_unseen_categories(spark, solved):
    data_dir, reference = solved
    applications_pdf = STANDARD_FEATURES.clean(
        read_table(spark, data_dir, "loan_applications")
    ).toPandas()
    applications_pdf = applications_pdf.drop_duplicates("application_id")
    scores = collect_by_key(
        modeling.score_applications(spark, data_dir), "application_id"
    )
    assert scores.keys() == set(applications_pdf.application_id)
    probabilities = np.array(
        [scores[app_id].probability for app_id in applications_pdf.application_id]
    )
    assert (
        np.abs(
            probabilities - reference.probability(reference.encode(applications_pdf))
        ).mean()
        < 0.002
    )
    tiers = np.array([*scoring.RISK_TIERS, scoring.HIGHEST_TIER])
    expected = tiers[np.searchsorted([0.10, 0.20, 0.35], probabilities, side="right")]
    assert [
        scores[app_id].risk_tier for app_id in applications_pdf.application_id
    ] == list(expected)


def test_jointly_trained_models_match_separate_fits(spark, messy_data):
    examples_df = load_training_examples(spark, messy_data)
    conditions = ["id % 2 = 0", "grade IS DISTINCT FROM 'A'", "id BETWEEN 2 AND 40"]
    fitted_models = models.fit_logistic(
        examples_df, build_training_sets(examples_df, conditions)
    )
    for condition, model in zip(conditions, fitted_models, strict=True):
        reference = ReferenceLogisticRegression(examples_df.where(condition).toPandas())
        actual = {
            (c["feature"], c["category"]): c["coefficient"] for c in model.coefficients
        }
        assert actual == pytest.approx(
            dict(zip(reference.slots, reference.best, strict=True)), abs=1e-4
        )


def test_overlapping_training_sets_store_each_loan_once(
    spark, small_data, monkeypatch, set_conf
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 100)
    monkeypatch.setattr(blocks, "MIN_TASK_ROWS", 100)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    examples_df = load_training_examples(spark, small_data)
    training_sets = build_training_sets(
        examples_df, [f"id % 3 != {fold}" for fold in range(3)]
    )

    def count_block_rows(block):
        row_count = len(block.profile_of)
        yield "stored", row_count
        yield "oversized", row_count > 100
        yield from (((set_index, block.label), row_count) for set_index in block.sets)

    totals = blocks.sum_over(
        blocks.pack_blocks(examples_df, blocks.CategoryEncoder(training_sets)),
        count_block_rows,
    )
    assert (totals["stored"], totals["oversized"]) == (examples_df.count(), 0)
    for set_index, training_set in enumerate(training_sets):
        assert [
            totals[set_index, 0],
            totals[set_index, 1],
        ] == training_set.preparation.label_counts


def count_training_jobs(spark, model_name, examples_df, training_sets):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        models.LEARNERS[model_name](examples_df, training_sets)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def test_boosted_models_share_training_passes(spark, small_data):
    examples_df = load_training_examples(spark, small_data)
    training_sets = build_training_sets(
        examples_df, [f"id % 3 != {fold}" for fold in range(3)]
    )
    min_passes = boosting.TREES * boosting.DEPTH
    assert (
        min_passes
        <= count_training_jobs(spark, models.BOOSTED, examples_df, training_sets)
        < 2 * min_passes
    )


def test_logistic_models_share_training_passes(spark, small_data):
    examples_df = load_training_examples(spark, small_data)
    training_sets = build_training_sets(
        examples_df, [f"id % 3 != {fold}" for fold in range(3)]
    )
    assert (
        0 < count_training_jobs(spark, models.LOGISTIC, examples_df, training_sets) < 20
    )


def test_boosted_model_matches_spark_ml_gbt(spark, small_data):
    examples_df = load_training_examples(spark, small_data)
    _, model = models.fit_boosted(
        examples_df, build_training_sets(examples_df, ["id % 3 = 0", "id % 5 > 0"])
    )
    scores_pdf = models.with_default_probability(model.pipeline, examples_df).toPandas()
    reference = ReferenceLogisticRegression(scores_pdf[scores_pdf.id % 5 > 0])
    rows = zip(
        map(Vectors.dense, reference.x),
        reference.y.tolist(),
        reference.weights.tolist(),
        strict=True,
    )
    gbt_params = {
        "maxIter": 10,
        "maxDepth": 3,
        "stepSize": 0.3,
        "minInstancesPerNode": 20,
    }
    spark_ml_model = GBTClassifier(weightCol="weight", **gbt_params).fit(
        spark.createDataFrame(list(rows), ["features", "label", "weight"]).coalesce(1)
    )
    expected = [
        spark_ml_model.predictProbability(Vectors.dense(x))[1]
        for x in reference.encode(scores_pdf)
    ]
    assert list(scores_pdf.probability) == pytest.approx(expected, abs=1e-6)
    expected_importances = pd.Series(
        spark_ml_model.featureImportances.toArray(),
        [name for name, _ in reference.slots],
    )
    for row in model.importances:
        assert row["importance"] == pytest.approx(
            expected_importances[[row["feature"]]].sum(), abs=1e-6
        )


@pytest.mark.parametrize("name", models.LEARNERS)
def test_training_handles_separable_labels_and_all_null_features(spark, name):
    null_features = {"purpose": None, "dti": None}
    loans = [
        make_loan(
            loan_id,
            loan_status=status,
            int_rate=rate,
            annual_income=1.2**loan_id,
            **null_features,
        )
        for status, rate in (("Current", 0.05), ("Charged Off", 0.25))
        for loan_id in range(60)
    ]
    raw_df = make_df(spark, "loans", loans)
    scored_rows = scoring.with_scores(
        models.train_default_model(raw_df, name).pipeline, raw_df
    ).collect()
    assert all(abs(row.probability - (row.int_rate > 0.1)) < 0.1 for row in scored_rows)


def test_both_models_generalise_and_are_saved_for_scoring(spark, medium_data, tmp_path):
    results = collect_by_key(
        modeling.train_default_models(spark, medium_data, tmp_path), "model_name"
    )
    total_count = read_loans(spark, medium_data).count()
    low_risk = make_application(1, grade="A", int_rate=0.06, dti=0.05)
    high_risk = make_application(
        2, grade="G", int_rate=0.22, dti=0.29, term="60 months", purpose=None
    )
    applications_dir = write_tables(
        tmp_path / "data", loan_applications=[low_risk, high_risk, high_risk]
    )
    assert list(results) == [models.LOGISTIC, models.BOOSTED]
    for name, row in results.items():
        holdout_count = row.tn + row.fp + row.fn + row.tp
        assert row.total_rows == row.train_rows + holdout_count == total_count
        assert holdout_count == pytest.approx(total_count / 5, abs=2)
        assert row.roc_auc > 0.65 and row.pr_auc > 0.2 and row.brier_score < 0.25
        assert row.cv_roc_auc_mean > 0.65 and 0 < row.cv_roc_auc_std < 0.05
        assert row.recall == round(row.tp / (row.tp + row.fn), 4)

        assessments_df = modeling.assess_applications(
            spark, applications_dir, model_path=str(tmp_path / name)
        )
        assessments = collect_by_key(assessments_df, "application_id")
        assert assessments[1].probability < 0.4 < 0.6 < assessments[2].probability
        assert (
            assessments[2].risk_drivers == "high_rate,high_dti,long_term,subprime_grade"
        )
        for expected_text in (
            "rate of 22.0%",
            "29.0% of income",
            "60 months",
            "grade G",
            scoring.DISCLAIMER,
        ):
            assert expected_text in assessments[2].explanation
        assert (
            "In its favour: a low interest rate of 6.0%" in assessments[1].explanation
        )
    coefficients = collect_by_key(
        Output(spark, tmp_path).read("logistic_coefficients"), "feature", "category"
    )
    assert (
        coefficients["grade", "A"].coefficient < coefficients["grade", "G"].coefficient
    )
    importances_pdf = Output(spark, tmp_path).read("boosted_importances").toPandas()
    assert importances_pdf.importance.sum() == pytest.approx(1)


def test_cross_validated_boosted_model_beats_interest_rate_baseline(
    spark, medium_data, tmp_path
):
    scores_pdf = modeling.boosted_default_scores(
        spark, medium_data, tmp_path
    ).toPandas()
    loans_pdf = load_training_examples(spark, medium_data).toPandas()
    assert sorted(scores_pdf.id) == sorted(loans_pdf.id)
    baseline_auc = compute_roc_auc(
        loans_pdf.int_rate.fillna(loans_pdf.int_rate.median()), loans_pdf.label
    )
    assert compute_roc_auc(scores_pdf.probability, scores_pdf.label) > baseline_auc

    auc_by_fold = {
        fold: compute_roc_auc(group.probability, group.label)
        for fold, group in scores_pdf.groupby("fold")
    }
    for fold, row in collect_by_key(
        Output(spark, tmp_path).read("fold_roc_auc"), "fold"
    ).items():
        assert row.roc_auc == pytest.approx(auc_by_fold[fold])
        assert row.roc_auc_std == pytest.approx(np.std(list(auc_by_fold.values())))


def make_low_cardinality_loans(spark, num_grades):
    """Build 20,000 loans whose features vary only in grade and rate; worse grades default more."""
    constant_columns = [
        F.lit(value).alias(name) for name, value in make_loan().items() if name != "id"
    ]
    is_default_sql = f"pmod(xxhash64(id), 100) < 3 + 12 * (id % {num_grades})"
    derived_columns = {
        "grade": F.expr(f"chr(65 + id % {num_grades})"),
        "int_rate": F.expr(f"0.06D + 0.04D * (id % {num_grades})"),
        "loan_status": F.expr(f"if({is_default_sql}, 'Charged Off', 'Fully Paid')"),
    }
    return (
        spark.range(20_000).select("id", *constant_columns).withColumns(derived_columns)
    )


def test_boosted_model_learns_from_four_distinct_feature_vectors(spark):
    scores_pdf = evaluation.cross_validated_scores(
        make_low_cardinality_loans(spark, 4)
    ).toPandas()
    baseline_auc = compute_roc_auc(scores_pdf.id % 4, scores_pdf.label)
    assert (
        compute_roc_auc(scores_pdf.probability, scores_pdf.label)
        > baseline_auc - 0.03
        > 0.65
    )


def test_both_models_learn_from_three_distinct_feature_vectors(spark):
    results = evaluation.benchmark_models(
        make_low_cardinality_loans(spark, 3)
    ).metrics.collect()
    assert [row.roc_auc > 0.65 for row in results] == [True, True]


def test_high_cardinality_feature_gets_one_coefficient_per_category(spark):
    loans_df = make_low_cardinality_loans(spark, 4).withColumn(
        "purpose", F.expr("concat('use ', id DIV 2)")
    )
    model = models.train_default_model(loans_df)
    coefficients = {row["category"]: row["coefficient"] for row in model.coefficients}
    scores_pdf = scoring.with_scores(
        model.pipeline, STANDARD_FEATURES.examples(loans_df)
    ).toPandas()
    # At the optimum, each category's coefficient equals the sum of its rows' weighted residuals.
    weights = len(scores_pdf) / (2 * np.bincount(scores_pdf.label)[scores_pdf.label])
    residuals = (
        (weights * (scores_pdf.label - scores_pdf.probability))
        .groupby(scores_pdf.purpose)
        .sum()
    )
    assert len(residuals) == 10_000
    assert [coefficients[name] for name in residuals.index] == pytest.approx(
        list(residuals), abs=1e-3
    )


def test_backtest_trains_only_on_prior_quarters(spark, small_data):
    loans_df = load_book(spark, small_data).withColumn(
        "start", F.trunc("issue_date", "quarter")
    )
    examples_pdf = (
        STANDARD_FEATURES.examples(loans_df, "start").toPandas().dropna(subset="start")
    )
    results = collect_by_key(
        modeling.backtest_default_model(spark, small_data), "quarter_start"
    )
    assert list(results) == sorted(set(examples_pdf.start))[1:]
    for start, row in results.items():
        train_pdf = examples_pdf[examples_pdf.start < start]
        test_pdf = examples_pdf[examples_pdf.start == start]
        reference = ReferenceLogisticRegression(train_pdf)
        labels = test_pdf.label.to_numpy()
        scores = reference.probability(reference.encode(test_pdf))
        assert row[1:4] == (len(train_pdf), len(test_pdf), labels.sum())
        expected = (
            scores.mean(),
            np.mean((scores - labels) ** 2),
            compute_roc_auc(scores, labels),
        )
        assert row[4:] == pytest.approx(expected, abs=1e-3)


def test_boosted_model_has_chance_auc_on_noise_and_is_deterministic(spark, messy_data):
    raw_df = read_loans(spark, messy_data)
    original_pdf, repartitioned_pdf = (
        evaluation.cross_validated_scores(loans_df)
        .sort("id", "fold", "probability")
        .toPandas()
        for loans_df in (raw_df, raw_df.repartition(5))
    )
    assert compute_roc_auc(
        original_pdf.probability, original_pdf.label
    ) == pytest.approx(0.5, abs=0.06)
    assert list(original_pdf.probability) == pytest.approx(
        list(repartitioned_pdf.probability)
    )


def test_holdout_fold_does_not_leak_into_training(spark):
    loans = [
        make_loan(loan_id, loan_status="Charged Off" if loan_id % 2 else "Current")
        for loan_id in range(1, 9)
    ]
    loans.append(make_loan(0, purpose="only in the holdout", loan_amount=9999))
    examples_df = STANDARD_FEATURES.examples(make_df(spark, "loans", loans))
    folds_df = examples_df.selectExpr(
        "*", f"if(id = 0, {split.HOLDOUT_FOLD}, 1) AS fold"
    )
    fitted_models, scores_df = evaluation.score_out_of_fold(
        folds_df, [split.HOLDOUT_FOLD], [models.LOGISTIC]
    )
    categories = {
        row["category"]
        for row in fitted_models[models.LOGISTIC, split.HOLDOUT_FOLD].coefficients
    }
    assert "only in the holdout" not in categories
    assert [(row.id, row.probability) for row in scores_df.collect()] == [
        (0, pytest.approx(0.5))
    ]


def test_higher_deciles_have_higher_default_rates(spark, medium_data):
    deciles_pdf = modeling.holdout_calibration(spark, medium_data).toPandas()
    assert list(deciles_pdf.decile) == list(range(1, 11))
    assert deciles_pdf.loans.sum() == pytest.approx(
        read_loans(spark, medium_data).count() / 5, abs=2
    )
    assert all(
        deciles_pdf.max_probability[:-1].to_numpy()
        <= deciles_pdf.min_probability[1:].to_numpy()
    )
    assert deciles_pdf.observed_rate.iloc[-1] > 3 * deciles_pdf.observed_rate.iloc[0]


@pytest.mark.parametrize("size", [3, 10, 27])
def test_calibration_assigns_remainder_rows_to_first_bins(spark, size):
    tied_rows = ({"id": 1, "label": 0, "probability": 0.5} for _ in range(size))
    scores_df = create_literal_df(
        spark, tied_rows, "id long, label int, probability double"
    )
    bins_df = metrics.compute_calibration(scores_df)
    expected = [len(chunk) for chunk in np.array_split(range(size), 10) if len(chunk)]
    assert [row.loans for row in bins_df.collect()] == expected


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("source", ["medium_data", "messy_data"])
def test_split_is_exactly_stratified_and_independent_of_input_order(
    request, spark, source
):
    examples_df = load_training_examples(spark, request.getfixturevalue(source))
    split_df = split.build_split_table(examples_df)
    repartitioned_split_df = split.build_split_table(examples_df.repartition(7))
    assert Counter(split_df.collect()) == Counter(repartitioned_split_df.collect())
    for _, group in split_df.toPandas().groupby("label"):
        is_test = group.subset == "test"
        assert abs(is_test.sum() - len(group) / 5) < 1
        assert list(group.fold.isna()) == list(is_test)
        fold_sizes = group.fold.value_counts()
        assert len(fold_sizes) == 5 and fold_sizes.max() - fold_sizes.min() <= 1
        assert compute_roc_auc(group.id, is_test) == pytest.approx(
            0.5, abs=3 / len(group) ** 0.5
        )


def test_holdout_respects_size_and_seed(spark):
    examples_df = spark.range(1000).selectExpr("id", "int(id % 5 = 0) AS label")
    first_holdout, second_holdout = (
        split.assign_folds(examples_df, 4, seed)
        .where(f"fold = {split.HOLDOUT_FOLD}")
        .collect()
        for seed in (1, 2)
    )
    assert Counter(row.label for row in first_holdout) == {0: 200, 1: 50}
    assert len(set(first_holdout) & set(second_holdout)) < 100


def test_infinite_feature_raises_error_with_column_name(spark):
    raw_df = make_df(
        spark, "loans", [make_loan(), make_loan(), make_loan(dti=float("inf"))]
    )
    with pytest.raises(ValueError, match="dti"):
        fit_preprocessor(STANDARD_FEATURES.examples(raw_df))


def test_preprocessing_parameters_are_saved_for_reuse(spark, tmp_path):
    loans = [
        make_loan(1, loan_amount=100, grade="B", dti=None, purpose=None),
        make_loan(2, loan_amount=300, grade="", dti=None, purpose=None),
        make_loan(3, loan_amount=None, grade=None, dti=None, purpose=None),
    ]
    data_dir = write_tables(tmp_path / "data", loans=loans)
    imputed_row = collect_by_key(
        modeling.model_feature_table(spark, data_dir, tmp_path / "out"), "id"
    )[3]
    assert (imputed_row.loan_amount_z, imputed_row.int_rate_z, imputed_row.grade) == (
        0,
        0,
        "",
    )
    assert (imputed_row.dti_z, imputed_row.purpose) == (None, None)
    saved_params = json.loads(
        (tmp_path / "out" / "feature_preparation.json").read_text("utf-8")
    )
    assert saved_params["scales"]["loan_amount"]["median"] == 200
    assert saved_params["categories"]["grade"] == ["", "B"]


@pytest.mark.parametrize(
    "column",
    ["total_payment", "loan_status", "last_payment_date", "net_margin", "loan_quality"],
)
def test_outcome_columns_are_rejected_as_features(column):
    with pytest.raises(LeakageError, match=column):
        FeatureSpec(numeric=("dti", column))


def test_missing_feature_raises_error_with_column_name(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="dti"):
        fit_preprocessor(
            STANDARD_FEATURES.examples(
                make_df(spark, "loans", [make_loan()]).drop("dti")
            )
        )
    missing_purpose_df = make_df(
        spark, "loan_applications", [make_application(1)]
    ).drop("purpose")
    missing_purpose_df.write.parquet(str(tmp_path / "loan_applications.parquet"))
    with pytest.raises(MissingColumnsError, match="purpose"):
        modeling.score_applications(spark, tmp_path)


@pytest.mark.parametrize(
    "job",
    [
        modeling.logistic_coefficients,
        modeling.score_applications,
        modeling.assess_applications,
        modeling.boosted_default_scores,
        modeling.holdout_calibration,
        modeling.backtest_default_model,
        modeling.train_default_models,
        stream_score_applications,
    ],
)
def test_model_jobs_return_no_rows_without_defaulted_loans(spark, tmp_path, job):
    loans = [make_loan(loan_id) for loan_id in range(30)]
    data_dir = write_tables(
        tmp_path, loans=loans, loan_applications=[make_application(1)]
    )
    assert job(spark, data_dir).count() == 0
