from dataclasses import replace

import numpy as np
import pytest

from returnrisk.errors import TrainingDataError
from returnrisk.models.classifiers import (
    BOOSTED,
    FOREST,
    MODEL_KINDS,
    LOGISTIC,
    Predictors,
)
from returnrisk.models.experiments import TrainingSet, backtest
from returnrisk.models.prepare import ClassCounts
from returnrisk.models.splits import SAMPLE_WEIGHT_COL, bounded_sample
from returnrisk.plans import features_sql, training
from returnrisk.plans.shared_sql import FEATURES_CTES
from returnrisk.schemas import FEATURES, FIRST_RETURN, LABEL, PREDICTORS
from returnrisk.sources.store import Store
from returnrisk.sources.tables import as_source
from tests.made_up import make_learnable_rows, write_tables
from tests.support import (
    SMALL_MODELS,
    assert_same_rows,
    to_pandas,
    pairwise_auc,
    collect_rows,
    run_sql,
)


def load_labelled_rows(source_dir, sql="FROM feature_rows"):
    """Load labelled rows into pandas, flag first returns and impute features with medians."""
    rows = run_sql(f"FROM ({sql}) WHERE return_fraud IN (0, 1)", source_dir).to_pandas()
    rows[FIRST_RETURN] = rows.days_since_last_return.isna().astype(float)
    rows[FEATURES] = rows[FEATURES].fillna(
        rows[FEATURES].dropna(axis=1, how="all").median()
    )
    return rows


def fit_reference_logistic(rows, is_train):
    """Fit a class-weighted, L2-regularised logistic regression.

    Return the coefficients (intercept last) and the predicted probabilities for all rows.
    """
    values = rows[PREDICTORS].fillna(0).to_numpy(float)
    has_variance = np.ptp(values[is_train], axis=0) > 0
    scaled = (values - values[is_train].mean(0)) / np.where(
        has_variance, values[is_train].std(0), 1
    )
    design_matrix = np.column_stack([scaled, np.ones(len(rows))])
    x = design_matrix[is_train]
    y = rows[LABEL].to_numpy(int)[is_train]
    weight = len(y) / (2 * np.bincount(y))[y]
    penalty = np.diag([1.0] * 13 + [0.0])
    beta = np.zeros(14)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T @ (x * (weight * p * (1 - p))[:, None]) + penalty
        beta -= np.linalg.solve(hessian, x.T @ (weight * (p - y)) + penalty @ beta)
    return beta, 1 / (1 + np.exp(-design_matrix @ beta))


@pytest.mark.parametrize(
    "tables", ["sample_tables", "awkward_tables", "learnable_tables"]
)
def test_logistic_coefficients_match_reference(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    rows = load_labelled_rows(source_dir)
    expected, _ = fit_reference_logistic(rows, np.full(len(rows), True))
    coefficients = dict(collect_rows(training.logistic_coefficients(spark, source_dir)))
    assert list(coefficients) == [*PREDICTORS, "intercept"]
    assert list(coefficients.values()) == pytest.approx(expected, rel=1e-3, abs=1e-5)


def test_logistic_probabilities_match_reference_fit_on_train_split(
    spark, sample_tables
):
    scored = to_pandas(training.train_logistic_model(spark, sample_tables))
    rows = load_labelled_rows(sample_tables).merge(
        scored, on=["row_id", LABEL], how="outer", validate="1:1"
    )
    _, expected = fit_reference_logistic(rows, (rows.split == "train").to_numpy())
    assert rows.fraud_probability.to_numpy() == pytest.approx(expected, abs=5e-4)


@pytest.mark.parametrize("kind", [FOREST, BOOSTED])
def test_full_size_tree_models_meet_minimum_holdout_auc(spark, sample_tables, kind):
    dataset = TrainingSet.of(as_source(spark, sample_tables).feature_rows(), ["row_id"])
    model = dataset.fit(kind)
    assert len(model.classifier.treeWeights) == 100
    test = to_pandas(model.classify(dataset.test))
    assert pairwise_auc(test[LABEL], test.fraud_probability) >= 0.75


@pytest.mark.parametrize(
    "job", [training.train_forest_model, training.train_boosted_model]
)
def test_tree_jobs_score_every_labelled_row_once(spark, learnable_tables, job):
    rows = to_pandas(job(spark, learnable_tables, SMALL_MODELS))
    assert sorted(rows.row_id) == sorted(load_labelled_rows(learnable_tables).row_id)
    assert rows.fraud_probability.between(0, 1).all()
    assert (rows.fraud_prediction == (rows.fraud_probability > 0.5)).all()
    test = rows[rows.split == "test"]
    assert (
        len(test) == 108 and pairwise_auc(test[LABEL], test.fraud_probability) >= 0.85
    )


def test_forest_is_independent_of_partitioning_and_row_order(spark, learnable_tables):
    df = as_source(spark, learnable_tables).feature_rows()
    layouts = df, df.repartition(5, "amount").sortWithinPartitions("num_pur")
    baseline_model, shuffled_model = (
        TrainingSet.of(layout, ["row_id"], SMALL_MODELS).fit(FOREST)
        for layout in layouts
    )
    assert_same_rows(baseline_model.score(df), shuffled_model.score(df))


@pytest.mark.parametrize(
    ("frauds", "expected"),
    [(300, [3700, 300]), (8000, [2000, 2000]), (19_900, [100, 3900])],
)
def test_bounded_sample_preserves_minority_class_and_weighted_totals(
    spark, frauds, expected
):
    df = spark.range(20_000).selectExpr("id", f"int(id < {frauds}) AS {LABEL}")
    counts = ClassCounts(20_000 - frauds, frauds)
    sample_df = bounded_sample(df, counts, 4000)
    weights_by_class = to_pandas(sample_df).groupby(LABEL)[SAMPLE_WEIGHT_COL]
    assert list(weights_by_class.size()) == pytest.approx(expected, rel=0.07)
    assert list(weights_by_class.sum()) == pytest.approx(list(counts), rel=0.07)
    assert_same_rows(bounded_sample(df.repartition(3), counts, 4000), sample_df)


def test_max_fit_rows_downsamples_only_train_split(spark, learnable_tables):
    df = as_source(spark, learnable_tables).feature_rows()
    dataset = TrainingSet.of(df, ["row_id"], replace(SMALL_MODELS, max_fit_rows=200))
    model = dataset.fit(LOGISTIC)
    train_sample = to_pandas(
        model.classifier.summary.predictions.select("label", "weight")
    )
    assert (
        len(train_sample) == pytest.approx(200, rel=0.2)
        and dataset.train_counts.total > 400
    )
    class_weights = list(train_sample.groupby("label").weight.sum())
    assert class_weights == pytest.approx(
        [dataset.train_counts.total / 2] * 2, rel=0.25
    )
    test = to_pandas(model.classify(dataset.test))
    assert (
        len(test) == 108 and pairwise_auc(test[LABEL], test.fraud_probability) >= 0.85
    )


def test_feature_importances_rank_informative_feature_first(spark, learnable_tables):
    importances = to_pandas(
        training.tree_feature_importances(spark, learnable_tables, SMALL_MODELS)
    )
    assert len(importances) == 26
    for _, ranking in importances.sort_values("importance_rank").groupby("model"):
        assert ranking.importance.is_monotonic_decreasing
        assert ranking.importance.sum() == pytest.approx(1)
        assert ranking.feature.iloc[0] == "num_true_ret"
        assert ranking.importance[ranking.feature == "num_ret"].item() == 0


def test_cross_validation(spark, learnable_tables):
    cv_results = to_pandas(
        training.cross_validate_models(spark, learnable_tables, SMALL_MODELS)
    )
    labels = load_labelled_rows(learnable_tables)[LABEL]
    assert set(cv_results.model) == set(MODEL_KINDS)
    for _, folds in cv_results.groupby("model"):
        assert sorted(folds.fold) == list(range(5))
        assert {folds.fold_rows.sum()} == set(folds.total_rows) == {len(labels)}
        assert {folds.fold_frauds.sum()} == set(folds.total_frauds) == {labels.sum()}
        assert (
            np.allclose(folds.auc_mean, folds.roc_auc.mean())
            and folds.roc_auc.mean() >= 0.85
        )
        assert np.allclose(folds.auc_std, folds.roc_auc.std(ddof=0))


def test_single_class_folds_have_null_auc(spark, tmp_path):
    rows = [row | {LABEL: int(row["row_id"] < 2)} for row in make_learnable_rows(40)]
    settings = replace(SMALL_MODELS, scale_in_folds=True)
    source = write_tables(tmp_path, feature_rows=rows)
    cv_results = to_pandas(training.cross_validate_models(spark, source, settings))
    assert len(cv_results) == 15 and cv_results.auc_mean.notna().all()
    assert (cv_results.roc_auc.isna() == (cv_results.fold_frauds == 0)).all()


def test_medians_can_be_fit_on_train_split_only(spark, learnable_tables):
    settings = replace(SMALL_MODELS, medians_from="train")
    dataset = TrainingSet.of(
        as_source(spark, learnable_tables).feature_rows(), ["row_id"], settings
    )
    expected = to_pandas(dataset.train)[FEATURES].median()
    assert [dataset.predictors.medians[name] for name in FEATURES] == pytest.approx(
        list(expected)
    )


def test_invalid_training_data_raises_descriptive_error(
    spark, awkward_tables, tmp_path
):
    with pytest.raises(TrainingDataError, match="without any value: amt_ret$"):
        training.train_forest_model(spark, awkward_tables)
    no_fraud_source = write_tables(
        tmp_path, feature_rows=[row | {LABEL: 0} for row in make_learnable_rows(20)]
    )
    with pytest.raises(TrainingDataError, match="0 frauds and 20 non-frauds"):
        training.train_logistic_model(spark, no_fraud_source)
    assert training.logistic_coefficients(spark, no_fraud_source).count() == 0


def test_predictors_reject_ids_and_incumbent_score():
    with pytest.raises(ValueError, match="item_id, model_pred"):
        Predictors({}, ("amount", "item_id", "model_pred"))


def test_model_comparison_matches_stored_reports(spark, sample_tables, tmp_path):
    comparison_df = training.train_and_compare_models(
        spark, sample_tables, tmp_path, SMALL_MODELS
    )
    models = to_pandas(comparison_df).set_index("model").sort_values("model_order")
    rows = load_labelled_rows(sample_tables, features_sql.RETURN_FEATURES)
    assert list(models.index) == ["incumbent", *MODEL_KINDS]
    assert set(models.test_rows) == {(len(rows) + 4) // 5}
    num_evaluated = models[["tp", "fp", "fn", "tn"]].sum(axis=1)
    assert (num_evaluated == models.test_rows)[list(MODEL_KINDS)].all() and (
        num_evaluated <= models.test_rows
    ).all()
    assert list(models.index[models.is_best]) == [models.f1.idxmax()]
    assert list(models.index[models.cv_auc_mean.isna()]) == ["incumbent"]
    assert (models.cv_auc_mean.dropna() >= 0.7).all()

    store = Store(spark, tmp_path)
    matrices = to_pandas(store.read("confusion_matrices")).set_index(
        ["model", "actual", "predicted"]
    )
    curves = to_pandas(store.read("roc_curves")).sort_values("point_no")
    for name, model in models.iterrows():
        assert (
            matrices.row_count[name, 0, 1] == model.fp
            and matrices.row_count[name, 1, 0] == model.fn
        )
        curve = curves[curves.model == name]
        assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(model.roc_auc)
    assert store.read("feature_importances").count() == 26
    assert_same_rows(
        store.read("daily_savings", ["model", "tp"]), comparison_df["model", "tp"]
    )
    assert to_pandas(store.read("split_summary")).row_count.sum() == len(rows)

    report = to_pandas(
        training.run_full_workflow(spark, sample_tables, tmp_path, SMALL_MODELS)
    )
    report = report.set_index("model").sort_values("model_order")
    stored = to_pandas(store.read("model_data_new"))
    assert np.allclose(report[["f1", "roc_auc"]], models[["f1", "roc_auc"]])
    assert (set(report.stored_rows), set(report.labelled_rows)) == (
        {len(stored)},
        {len(rows)},
    )
    assert np.allclose(report.avg_num_true_ret, stored.num_true_ret.mean())
    assert set(report.high_value_cut) == {
        stored.amount.nlargest(len(stored) // 10 + 1).min()
    }


def test_uplift_uses_supplied_features_as_baseline(spark, sample_tables):
    result = to_pandas(training.new_feature_uplift(spark, sample_tables))
    uplift = result.set_index("feature_set")
    assert uplift.predictor_count.to_dict() == {
        "supplied": 5,
        "with_true_returns": 6,
        "all": 13,
    }
    assert uplift.test_rows.nunique() == 1 and uplift.roc_auc["all"] >= 0.75
    assert np.allclose(uplift.f1_gain, uplift.f1 - uplift.f1["supplied"])
    assert np.allclose(uplift.auc_gain, uplift.roc_auc - uplift.roc_auc["supplied"])


def test_backtest_split_counts_and_auc(spark, sample_tables):
    features_with_year_sql = f"""
        WITH {FEATURES_CTES} SELECT built.*, year(return_time) AS year
        FROM built JOIN returned USING (retailer_id, transaction_id, item_id)"""
    rows = load_labelled_rows(sample_tables, features_with_year_sql)
    result = sorted(collect_rows(training.out_of_time_backtest(spark, sample_tables)))
    assert [row[0] for row in result] == sorted(set(rows.year))[1:]
    for year, *counts, incumbent_auc, forest_auc in result:
        train = rows[rows.year < year]
        test = rows[rows.year == year]
        assert counts == [len(train), train[LABEL].sum(), len(test), test[LABEL].sum()]
        scored = test.dropna(subset="model_pred")
        assert incumbent_auc == pytest.approx(
            pairwise_auc(scored[LABEL], scored.model_pred)
        )
        assert forest_auc >= 0.75


def test_backtest_does_not_leak_test_year_into_training(spark, learnable_tables):
    df = (
        as_source(spark, learnable_tables)
        .feature_rows()
        .selectExpr(
            "* EXCEPT (num_true_ret)",
            "if(row_id % 3 = 0, hash(row_id) / 1e9, num_true_ret) AS num_true_ret",
            "make_date(2022 + row_id % 3, 6, 1) AS return_time",
            *[
                "'A' AS retailer_id",
                "row_id AS transaction_id",
                "1L AS item_id",
                "0.5D AS model_pred",
            ],
        )
    )
    auc_by_year = dict(
        collect_rows(backtest(df, SMALL_MODELS)["test_year", "forest_auc"])
    )
    assert auc_by_year[2023] < 0.7 and auc_by_year[2024] > 0.85


def test_full_size_models_meet_minimum_cross_validation_auc(spark, sample_tables):
    models = to_pandas(
        training.train_and_compare_models(spark, sample_tables)
    ).set_index("model")
    assert (models.cv_auc_mean[list(MODEL_KINDS)] >= 0.75).all()


def test_backtest_is_empty_without_labelled_returns(spark, empty_tables):
    assert training.out_of_time_backtest(spark, empty_tables).count() == 0
