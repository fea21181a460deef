"""Tests for production model scoring, retraining and tuning."""

import math
import shutil
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from returnrisk.cli import main
from returnrisk.errors import MissingColumnsError, SourceError, TrainingDataError
from returnrisk.models.bundle import get_feature_rules, load_bundle, save_bundle
from returnrisk.models.splits import stratified_split
from returnrisk.plans import (
    features_sql,
    history_sql,
    production,
    renewal,
    scoring,
    training,
)
from returnrisk.schemas import FEATURE_TABLE, FEATURES, LABEL, PREDICTORS, RETURN_KEY
from returnrisk.sources.store import Store
from returnrisk.sources.tables import as_source
from tests.made_up import NAN, START, make_line, write_table, write_tables
from tests.support import (
    SMALL_MODELS,
    assert_same_rows,
    to_pandas,
    pairwise_auc,
    collect_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def trained(spark, sample_tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("production")
    return folder, to_pandas(
        training.train_and_save_model(spark, sample_tables, folder, SMALL_MODELS)
    )


@pytest.fixture(scope="module")
def model(spark, trained):
    return load_bundle(Store(spark, trained[0]))


@pytest.fixture
def folder(trained, tmp_path):
    """Return a per-test copy of the stored features and the production model."""
    return shutil.copytree(trained[0], tmp_path / "risk")


def read_bundle_files(folder):
    paths = (folder / "fraud_model").rglob("*")
    return {path: path.read_bytes() for path in paths if path.is_file()}


def test_jobs_raise_without_saved_model(spark, sample_tables, tmp_path):
    for job in (
        production.describe_saved_model,
        production.score_stored_table,
        production.score_raw_returns,
        production.explain_undecided_returns,
        scoring.upload_review_report,
        renewal.retrain_and_promote_model,
    ):
        with pytest.raises(SourceError, match="No saved model"):
            job(spark, sample_tables, model_folder=tmp_path)
    assert not list(tmp_path.iterdir())


def test_describe_saved_model_requires_only_bundle(spark, trained, tmp_path):
    model_folder, training_report = trained
    shutil.copytree(model_folder / "fraud_model", tmp_path / "fraud_model")
    description = to_pandas(
        production.describe_saved_model(spark, None, model_folder=tmp_path)
    )
    shared_columns = ["feature", "feature_no", "fill_value", "importance"]
    assert description[shared_columns].equals(training_report[shared_columns])
    assert list(description.feature[description.is_input]) == FEATURES
    ranked = description.sort_values(["importance", "feature"], ascending=[False, True])
    assert list(ranked.importance_rank) == list(range(1, 14))
    cutoff = Store(spark, model_folder).read("feature_report").first().high_value_cut
    metadata = description[
        ["model_kind", "tree_count", "predictor_count", "high_value_cut"]
    ]
    assert set(metadata.itertuples(index=False)) == {("Random Forest", 12, 13, cutoff)}


def test_score_stored_table_preserves_rows_and_columns(spark, sample_tables, folder):
    bundle_before = read_bundle_files(folder)
    input_df = as_source(spark, sample_tables).read("feature_rows")
    scored_df = production.score_stored_table(
        spark, sample_tables, folder, threshold=0.3
    )
    assert scored_df.columns == [
        *input_df.columns,
        "fraud_probability",
        "fraud_prediction",
    ]
    assert_same_rows(scored_df.select(*input_df.columns), input_df)
    labelled = to_pandas(scored_df).dropna(subset=LABEL)
    assert (labelled.fraud_prediction == (labelled.fraud_probability >= 0.3)).all()
    auc = Store(spark, folder).read("review_metrics").first().roc_auc
    assert auc == pytest.approx(
        pairwise_auc(labelled[LABEL], labelled.fraud_probability)
    )
    assert auc >= 0.7 and read_bundle_files(folder) == bundle_before

    with pytest.raises(SourceError, match="is the input"):
        production.score_stored_table(
            spark, None, folder, table=str(folder / "scored_table")
        )
    with pytest.raises(
        MissingColumnsError, match="num_true_ret, .*high_value_return_flag$"
    ):
        production.score_stored_table(spark, sample_tables, folder, table="model_data")
    assert scored_df.count() == input_df.count()


def test_raw_return_features_match_batch_features(spark, awkward_tables, folder):
    scored_df = production.score_raw_returns(spark, awkward_tables, folder)
    returns = run_sql(history_sql.CLASSIFIED_RETURNS, awkward_tables)
    assert_same_rows(scored_df[RETURN_KEY], returns.select(RETURN_KEY))
    totals = run_sql(history_sql.TRAILING_YEAR_BASE_FEATURES, awkward_tables).drop(
        "customer_id"
    )
    assert_same_rows(scored_df.dropna(subset="num_pur")[totals.column_names], totals)
    history_columns = [*RETURN_KEY, "num_true_ret", *FEATURES[7:10]]
    batch_rows = collect_rows(
        run_sql(features_sql.RETURN_FEATURES, awkward_tables).select(history_columns)
    )
    actual_by_key = {row[:3]: row for row in collect_rows(scored_df[history_columns])}
    expected = [row for row in batch_rows if row[:3] in actual_by_key]
    assert len(expected) > 100
    assert_same_rows([actual_by_key[row[:3]] for row in expected], expected)


def test_score_raw_returns_applies_bundle_feature_rules(spark, model, tmp_path):
    rules = {"void_minutes": 60, "by_magnitude": True, "high_value_cut": 25.0}
    save_bundle(model, Store(spark, tmp_path / "out"), feature_rules=rules)
    lines = [
        make_line(1, "2023-01-01 10:00", sale="Y", amount=100.0),
        make_line(2, "2023-01-01 10:30", original=1, amount=-10.0),
        make_line(3, "2023-01-03 10:00", original=1, amount=-30.0),
        make_line(4, "2023-01-05 10:00", amount=NAN),
        make_line(5, "2023-01-05 10:00", amount=-25.0),
    ]
    links = [("A", transaction_id, 7) for transaction_id in range(1, 5)]
    write_table(
        tmp_path / "in" / "transaction_lines.parquet", "transaction_lines", lines * 2
    )
    write_table(tmp_path / "in" / "customer_links.parquet", "customer_links", links)
    scored_df = production.score_raw_returns(spark, tmp_path / "in", tmp_path / "out")
    expected = [
        (2, 0.1, 1, 1, 10.0, -10.0, 0, 0.0, None, None, None, None, 0),
        (3, 0.4, 1, 2, 40.0, -30.0, 0, 0.0, None, None, None, None, 1),
        (4, 0.4, 1, 3, 40.0, None, 1, 1.0, 2.0, 1.0, None, 40.0, 0),
        (5, None, None, None, None, -25.0, 0, None, None, None, None, None, 1),
    ]
    assert_same_rows(scored_df.select("transaction_id", *FEATURES), expected)
    with pytest.raises(SourceError, match="without its feature rules"):
        get_feature_rules(replace(model, feature_rules=None))


def test_feature_effects_match_single_row_predictions(
    spark, sample_tables, folder, model
):
    effects = to_pandas(
        production.explain_undecided_returns(spark, sample_tables, folder)
    )
    unlabelled = to_pandas(
        Store(spark, folder).read(FEATURE_TABLE).where(f"{LABEL} IS NULL")
    )
    unlabelled["is_first_return"] = unlabelled.days_since_last_return.isna()
    medians = model.predictors.medians
    imputed = (
        unlabelled.set_index(RETURN_KEY)[PREDICTORS]
        .astype(float)
        .fillna(medians)
        .sort_index()
    )
    actual = effects.pivot(
        index=RETURN_KEY, columns="feature", values="feature_value"
    ).sort_index()
    assert len(imputed) and np.allclose(actual[PREDICTORS], imputed)

    def predict_probability(predictors):
        return model.classifier.predictProbability(
            Vectors.dense(list(predictors.values()))
        )[1]

    for row in effects.sample(60, random_state=0).itertuples():
        features = imputed.loc[
            row.retailer_id, row.transaction_id, row.item_id
        ].to_dict()
        assert row.typical_value == medians[row.feature]
        assert row.fraud_probability == predict_probability(features)
        assert row.probability_at_typical == predict_probability(
            features | {row.feature: row.typical_value}
        )
    assert (
        effects.effect == effects.fraud_probability - effects.probability_at_typical
    ).all()
    assert not effects.effect[effects.feature_value == effects.typical_value].any()
    effects = effects.sort_values(["effect", "feature"], ascending=[False, True])
    assert (effects.reason_rank == effects.groupby(RETURN_KEY).cumcount() + 1).all()


def test_review_report_and_exports_apply_per_upload_controls(
    spark, folder, model, tmp_path
):
    header = ",".join([*FEATURES, LABEL])
    record = "1," * 12
    csv_text = f"{header}\n{record}1\n{record}0\n{record}\n$1"
    uploads = [
        (1, "own.csv", START, 0.0, csv_text),
        (2, "fallback.csv", START, NAN, csv_text),
        (3, "widened.csv", START, None, csv_text),
        (4, "empty.csv", START, 0.25, header),
        (5, "rejected.csv", START, None, "amount\n1"),
    ]
    controls_path = tmp_path / "controls.csv"
    controls_path.write_text(
        "upload_id,threshold,min_probability,only_fraud,top_features\n3,,0,false,1\n4,0.75,,,\n"
    )
    source_args = ["--source-path", write_tables(tmp_path / "in", upload_files=uploads)]
    path_args = [
        "--model",
        folder,
        "--destination",
        folder,
        "--controls",
        controls_path,
    ]
    assert (
        main(["review-uploads", *source_args, *map(str, path_args), "--threshold", "1"])
        == 0
    )
    report_df = Store(spark, folder).read("review_report")
    ranked_features = list(model.ranked_importances())
    top_features = ",".join(ranked_features[:10])
    null_metrics = [None] * 5
    expected = [
        (1, 0.0, 3, 1, 2, 3, 100.0, 3, 0.5, 0.5, 1.0, 2 / 3, 0.5, top_features),
        (2, 1.0, 3, 1, 2, 0, 0.0, 0, 0.5, 0.0, 0.0, 0.0, 0.5, top_features),
        (3, 1.0, 3, 1, 2, 0, 0.0, 3, 0.5, 0.0, 0.0, 0.0, 0.5, ranked_features[0]),
        (4, 0.75, 0, 0, 0, 0, 0.0, 0, *null_metrics, top_features),
    ]
    assert_same_rows(report_df.drop("mean_probability"), expected)
    assert collect_rows(
        report_df.where("mean_probability IS NULL").select("upload_id")
    ) == [(4,)]
    exports = (folder / "upload_exports").glob("*/*/part-*")
    line_counts = {
        file.parent.name: len(file.read_text().splitlines()) for file in exports
    }
    assert line_counts == {"upload=1": 4, "upload=2": 1, "upload=3": 4, "upload=4": 1}


def test_retrained_model_is_promoted_only_if_better(
    spark, sample_tables, folder, model
):
    zero_depth_settings = replace(SMALL_MODELS, forest_depth=0)
    baseline_model = training.load_training_set(
        Store(spark, folder), zero_depth_settings
    ).fit("forest")
    save_bundle(baseline_model, Store(spark, folder), feature_rules=model.feature_rules)

    def run_retraining():
        comparison_df = renewal.retrain_and_promote_model(
            spark, sample_tables, folder, SMALL_MODELS
        )
        return comparison_df.orderBy("model").collect()

    current, retrained = run_retraining()
    assert (
        retrained.f1 > current.f1
        and retrained.in_production
        and not current.in_production
    )
    ordered_labels_sql = """
        SELECT return_fraud FROM model_data
        JOIN (SELECT DISTINCT * FROM transaction_lines WHERE sale = 'N')
            USING (retailer_id, transaction_id, item_id)
        WHERE return_fraud IN (0, 1) ORDER BY transaction_time, retailer_id, transaction_id, item_id
    """
    labels = run_sql(ordered_labels_sql, sample_tables)[LABEL].to_pylist()
    n_train = len(labels) - math.ceil(len(labels) / 5)
    assert retrained[1:5] == (
        n_train,
        sum(labels[:n_train]),
        len(labels) - n_train,
        sum(labels[n_train:]),
    )

    bundle_before = read_bundle_files(folder)
    promoted, challenger = run_retraining()
    assert promoted[1:] == retrained[1:] and challenger.f1 == promoted.f1
    assert not challenger.in_production and read_bundle_files(folder) == bundle_before


def test_single_class_retraining_raises_and_preserves_bundle(spark, folder, tmp_path):
    tables = {
        "transaction_lines": [make_line(1, START)],
        "model_data": [("A", 1, 1, 0)],
    }
    bundle_before = read_bundle_files(folder)
    with pytest.raises(TrainingDataError, match="both classes"):
        renewal.retrain_and_promote_model(
            spark, write_tables(tmp_path / "in", **tables), folder
        )
    assert read_bundle_files(folder) == bundle_before


def test_depth_tuning_and_refit_exclude_holdout(spark, folder):
    store = Store(spark, folder)
    bundle_before = read_bundle_files(folder)
    cv_results = to_pandas(
        renewal.tune_on_stored_features(store, [3, 0], replace(SMALL_MODELS, folds=3))
    )
    split_df = stratified_split(store.read(FEATURE_TABLE))
    tuned_model = load_bundle(Store(spark, folder / renewal.TUNED_FOLDER))
    scored = to_pandas(tuned_model.score(split_df))
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    per_depth = cv_results.groupby("max_depth")
    assert set(per_depth.fold_rows.sum()) == set(cv_results.train_rows) == {len(train)}
    assert np.allclose(per_depth.roc_auc.transform("mean"), cv_results.auc_mean)
    assert list(cv_results.max_depth[cv_results.is_best]) == [3] * 3
    assert cv_results.test_auc[~cv_results.is_best].isna().all()
    auc = pairwise_auc(test[LABEL], test.fraud_probability)
    assert np.allclose(cv_results.test_auc[cv_results.is_best], auc)
    assert (tuned_model.classifier.getMaxDepth(), tuned_model.train_counts.total) == (
        3,
        len(train),
    )
    medians = [tuned_model.predictors.medians[name] for name in FEATURES]
    assert np.allclose(medians, train[FEATURES].median())
    assert read_bundle_files(folder) == bundle_before
