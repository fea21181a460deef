import csv
import json

import numpy as np
import pytest

from returnrisk.errors import MissingColumnsError, SourceError
from returnrisk.models.bundle import describe_bundle, load_bundle, save_bundle
from returnrisk.models.classifiers import FOREST, MODEL_KINDS
from returnrisk.models.experiments import TrainingSet
from returnrisk.plans import features_sql, intake, scoring, training
from returnrisk.schemas import FEATURES, LABEL, PREDICTORS, RETURN_KEY
from returnrisk.sources.exports import UPLOAD_EXPORTS, export_uploads
from returnrisk.sources.store import Store
from returnrisk.sources.tables import as_source
from returnrisk.sources.uploads import upload_files
from returnrisk.streaming.scores import stream_score_returns
from tests.made_up import NAN, START, write_tables
from tests.support import (
    SMALL_MODELS,
    assert_same_rows,
    to_pandas,
    pairwise_auc,
    collect_rows,
    run_sql,
    table,
)


@pytest.fixture(scope="module")
def handed_in(spark, learnable_tables):
    return as_source(spark, learnable_tables).feature_rows()


@pytest.fixture(scope="module")
def data(handed_in):
    return TrainingSet.of(handed_in, ["row_id"], SMALL_MODELS, holdout=False)


@pytest.fixture(scope="module")
def forest(data):
    return data.fit(FOREST)


def test_save_bundle_replaces_previous_model_and_preserves_scores(
    spark, data, handed_in, tmp_path
):
    for kind in MODEL_KINDS:
        fitted = data.fit(kind)
        save_bundle(fitted, Store(spark, tmp_path))
        loaded = load_bundle(Store(spark, tmp_path))
        assert (loaded.kind, loaded.predictors) == (kind, fitted.predictors)
        assert loaded.predictors.inputs == FEATURES
        assert set(collect_rows(loaded.score(handed_in))) == set(
            collect_rows(fitted.score(handed_in))
        )


def test_load_rejects_missing_or_partially_saved_bundle(spark, data, forest, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(SourceError, match="No saved model"):
        load_bundle(store)
    save_bundle(forest, store)
    classifier_path = tmp_path / "fraud_model" / "version-1" / "classifier"
    for part_file in (classifier_path / "data").glob("*.parquet"):
        part_file.unlink()
    with pytest.raises(SourceError, match="partly saved"):
        load_bundle(store)
    data.fit(FOREST).classifier.write().overwrite().save(str(classifier_path))
    with pytest.raises(SourceError, match="partly saved"):
        load_bundle(store)


def test_interrupted_save_keeps_previous_model_active(
    spark, data, forest, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path)
    new_model = data.fit(FOREST)
    save_bundle(forest, store)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("returnrisk.models.bundle.replacing_writer", lambda df: 1 / 0)
        save_bundle(new_model, store)
    assert load_bundle(store).classifier.uid == forest.classifier.uid
    save_bundle(new_model, store)
    assert describe_bundle(store).first().model_id == new_model.classifier.uid


def test_scoring_jobs_do_not_train_or_replace_production_model(
    spark, learnable_tables, forest, tmp_path
):
    for job in (scoring.score_and_review_uploads, scoring.score_form_entries):
        with pytest.raises(SourceError, match="No saved model"):
            job(spark, learnable_tables, tmp_path)
    save_bundle(forest, Store(spark, tmp_path))
    jobs = scoring.score_and_review_uploads, scoring.score_form_entries
    for job in (*jobs, scoring.score_with_saved_model, stream_score_returns):
        job(spark, learnable_tables, tmp_path, settings=SMALL_MODELS)
        assert (
            describe_bundle(Store(spark, tmp_path)).first().model_id
            == forest.classifier.uid
        )


def test_scoring_error_lists_all_missing_features(forest, handed_in):
    with pytest.raises(MissingColumnsError, match="num_pur, amount$"):
        forest.score(handed_in.drop("amount", "num_pur"))


def test_scores_are_independent_of_other_rows_and_column_order(
    spark, learnable_tables, handed_in, forest
):
    scored_df = scoring.score_with_saved_model(
        spark, learnable_tables, settings=SMALL_MODELS
    )
    assert_same_rows(scored_df.select(*handed_in.columns), handed_in)
    subset_df = handed_in.where("amount IS NULL").select("row_id", *reversed(FEATURES))
    score_columns = ["row_id", "fraud_probability", "fraud_prediction"]
    assert_same_rows(
        forest.score(subset_df)[score_columns],
        scored_df.where("amount IS NULL")[score_columns],
    )


def test_form_entries_are_scored_with_defaults_not_medians(
    spark, learnable_tables, forest
):
    scored_df = scoring.score_form_entries(
        spark, learnable_tables, settings=SMALL_MODELS
    )
    expected_df = forest.score(intake.complete_form_entries(spark, learnable_tables))
    assert_same_rows(scored_df, expected_df.select(*scored_df.columns))


def test_unlabelled_returns_are_ranked_per_retailer(spark, sample_tables, tmp_path):
    scored_df = scoring.score_unlabelled_returns(
        spark, sample_tables, tmp_path, SMALL_MODELS
    )
    columns = [*RETURN_KEY, "amount", "model_pred", "num_true_ret"]
    unlabelled_sql = f"FROM ({features_sql.RETURN_FEATURES}) WHERE return_fraud IS NULL"
    assert_same_rows(
        scored_df[columns], run_sql(unlabelled_sql, sample_tables).select(columns)
    )
    scores = to_pandas(Store(spark, tmp_path).read("scored_returns"))
    scores = scores.sort_values(
        ["fraud_probability", *RETURN_KEY], ascending=[False, True, True, True]
    )
    assert (scores.risk_rank == scores.groupby("retailer_id").cumcount() + 1).all()
    assert scores.train_auc.nunique() == 1 and scores.train_auc.min() >= 0.75


def test_training_and_upload_scoring_end_to_end(spark, sample_tables, tmp_path):
    training_report = to_pandas(
        training.train_and_save_model(spark, sample_tables, tmp_path, SMALL_MODELS)
    )
    features = to_pandas(
        Store(spark, tmp_path).read("model_data_new").where("return_fraud IN (0, 1)")
    )
    features["is_first_return"] = features.days_since_last_return.isna()
    assert list(training_report.sort_values("feature_no").feature) == PREDICTORS
    assert np.allclose(
        training_report.fill_value, features[training_report.feature].median()
    )
    assert training_report.importance.sum() == pytest.approx(1)
    assert set(training_report.train_rows + training_report.test_rows) == {
        len(features)
    }
    rules = json.loads(describe_bundle(Store(spark, tmp_path)).first().rules)
    assert rules["anchor"] == "oldest"
    assert (
        rules["high_value_cut"]
        == features.amount[features.high_value_return_flag == 1].min()
    )

    scored_df = scoring.score_and_review_uploads(
        spark, sample_tables, model_folder=tmp_path
    )
    valid_df = (
        intake.parse_feature_uploads(spark, sample_tables)
        .where("NOT is_bad")
        .drop("is_bad")
    )
    assert_same_rows(scored_df.select(*valid_df.columns), valid_df)
    labelled = to_pandas(scored_df).dropna(subset=LABEL)
    assert pairwise_auc(labelled[LABEL], labelled.fraud_probability) >= 0.7


def read_export(folder):
    (part_file,) = folder.glob("part-*")
    with part_file.open(newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def test_upload_review_reports_and_exports(spark, forest, tmp_path):
    def make_record(true_returns, *extras):
        values = [true_returns if name == "num_true_ret" else 0 for name in FEATURES]
        return ",".join(map(str, [*values, *extras]))

    header = ",".join(FEATURES)
    records = [
        make_record(-2, 0, "calm"),
        make_record(6, 1, '"a, ""b""\nc\\"'),
        make_record("$6", 1),
        make_record(6, 0),
    ]
    uploads = [
        (1, "a.csv", START, NAN, "\n".join([f"{header},return_fraud,note", *records])),
        (
            2,
            "b.csv",
            START,
            0.0,
            "\n".join([header, make_record(-2), make_record(6), make_record(-2)]),
        ),
        (3, "c.csv", START, None, "amount\n1"),
    ]
    store = Store(spark, tmp_path)
    scored_df = scoring.review_uploads(
        forest, table(spark, "upload_files", uploads), store
    )
    expected_ranks = [
        (1, 1, None),
        (1, 2, 1),
        (1, 4, 2),
        (2, 1, 2),
        (2, 2, 1),
        (2, 3, 3),
    ]
    assert_same_rows(scored_df["upload_id", "record_no", "review_rank"], expected_ranks)

    def read_rows(name, *columns):
        return sorted(collect_rows(store.read(name, ["upload_id", *columns])))

    assert read_rows("rejected_uploads") == [(3,)]
    assert read_rows("bad_records", "record_no", "bad_text") == [(1, 3, records[2])]
    assert read_rows("review_overview", "scored_returns", "predicted_frauds") == [
        (1, 3, 2),
        (2, 3, 3),
    ]
    assert read_rows("review_metrics", "precision", "recall", "roc_auc") == [
        (1, 0.5, 1.0, 0.75)
    ]
    expected_counts = {
        "histogram": 100,
        "confusion": 4,
        "sweep": 101,
        "top_features": 10,
    }
    assert {
        name: store.read(f"review_{name}").count() for name in expected_counts
    } == expected_counts

    export_root = tmp_path / UPLOAD_EXPORTS
    first_export = read_export(
        export_root / "high_risk_transactions_threshold_0.5" / "upload=1"
    )
    assert [(row[LABEL], row["note"]) for row in first_export] == [
        ("1", 'a, "b"\nc\\'),
        ("0", ""),
    ]
    export_uploads(
        scored_df.where("fraud_prediction = 1 AND upload_id = 2"),
        store,
        rows_per_file=2,
    )
    parts = [
        read_export(part) for part in sorted(export_root.glob("*threshold*/upload=*"))
    ]
    assert [[row["record_no"] for row in part] for part in parts] == [["2", "1"], ["3"]]
    assert list(parts[0][0])[2:] == ["fraud_probability", "fraud_prediction", *FEATURES]


def test_review_handles_controls_default_threshold_and_no_valid_records(
    spark, forest, tmp_path
):
    header = ",".join(FEATURES)
    low_risk = "0,0,0,0,0,-2"
    high_risk = "0,0,0,0,0,6"
    uploads = [
        (1, "a.csv", START, None, f"{header}\n{low_risk}\n{high_risk}"),
        (2, "b.csv", START, 0.0, f"{header}\n{low_risk}"),
        (3, "c.csv", START, None, f"{header}\n$1"),
    ]
    uploads_df = upload_files(
        spark, write_tables(tmp_path / "in", upload_files=uploads), threshold=1.1
    )
    store = Store(spark, tmp_path / "out")
    scored_df = scoring.review_uploads(
        forest, uploads_df, store, 0.5, only_fraud=False, top_features=3
    )
    assert_same_rows(
        scored_df["upload_id", "threshold", "fraud_prediction", "review_rank"],
        [(1, 1.1, 0, None), (1, 1.1, 0, 1), (2, 0.0, 1, None)],
    )
    overview_df = store.read("review_overview", ["upload_id", "scored_returns"])
    assert_same_rows(overview_df, [(1, 2), (2, 1), (3, 0)])
    assert store.read("review_top_features").count() == 3
