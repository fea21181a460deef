"""Model comparison using a shared holdout set, cross-validation, ablation and backtesting.

Independent fits are submitted concurrently, because a single iterative fit leaves most of the
cluster idle between iterations.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.functions.decisions import OUTCOMES, decision_metrics, predicts_fraud
from returnrisk.functions.numbers import present
from returnrisk.models import splits
from returnrisk.models.classifiers import (
    FOREST,
    MODEL_KINDS,
    LOGISTIC,
    TREE_KINDS,
    FraudModel,
    Predictors,
    TrainingSettings,
    feature_importance,
    fit_forests,
    fit_model,
    fit_tree_models,
    materialize_training_data,
)
from returnrisk.models.prepare import (
    ClassCounts,
    select_model_columns,
    fit_predictor_medians,
)
from returnrisk.operators import metrics, savings
from returnrisk.operators.review import PREDICTION, PROBABILITY
from returnrisk.schemas import (
    INCUMBENT,
    LABEL,
    PREDICTORS,
    RETURN_KEY,
    SUPPLIED_FEATURES,
)
from returnrisk.scratch import materialize
from returnrisk.session import run_concurrently, create_local_df

MODEL_ORDER = (INCUMBENT, *MODEL_KINDS)

FEATURE_SETS = {
    "supplied": SUPPLIED_FEATURES,
    "with_true_returns": [*SUPPLIED_FEATURES, "num_true_ret"],
    "all": PREDICTORS,
}

_PREDICTION_SCHEMA = {LABEL: "int", "score": "double", PREDICTION: "int"}


@dataclass(frozen=True)
class TrainingSet:
    """Validated labelled returns ready for training, with optional ``split`` and ``fold``."""

    rows: DataFrame
    counts: ClassCounts
    predictors: Predictors
    settings: TrainingSettings

    @classmethod
    def of(
        cls,
        table: DataFrame,
        keys: Sequence[str],
        settings: TrainingSettings = TrainingSettings(),
        holdout: bool = True,
        folds: bool = False,
    ) -> "TrainingSet":
        """Build a training set from a stored table.

        Raises if there is only one class or a feature has no values.
        """
        incumbent_cols = ["model_pred"] if "model_pred" in table.columns else []
        rows = select_model_columns(table, [*keys, *incumbent_cols])
        counts = ClassCounts.of(rows)
        counts.require_both()
        tasks: dict[str, Callable] = {}
        if holdout:
            test_share = settings.test_share
            tasks["split"] = lambda: splits.holdout_column(
                rows, keys, counts, test_share, settings.seed
            )
        if folds:
            num_folds = settings.folds
            tasks["fold"] = lambda: splits.fold_column(
                rows, keys, counts, num_folds, settings.seed
            )
        if settings.medians_from == "all" or not holdout:
            tasks["medians"] = lambda: fit_predictor_medians(rows)
        results = dict(zip(tasks, run_concurrently(table.sparkSession, tasks.values())))
        medians = results.pop("medians", None)
        prepared_df = materialize_training_data(
            rows.withColumns(results), keys, counts.total
        )
        medians = medians or fit_predictor_medians(
            prepared_df.filter("split = 'train'")
        )
        return cls(prepared_df, counts, Predictors(medians), settings)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def train(self) -> DataFrame:
        return (
            self.rows.filter("split = 'train'")
            if "split" in self.rows.columns
            else self.rows
        )

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")

    @property
    def train_counts(self) -> ClassCounts:
        test_counts = splits.compute_holdout_sizes(
            self.counts, self.settings.test_share
        )
        return (
            self.counts.without(test_counts)
            if "split" in self.rows.columns
            else self.counts
        )

    @property
    def test_size(self) -> int:
        return self.counts.total - self.train_counts.total

    def fit(
        self,
        kind: str,
        predictor_names: Sequence[str] = tuple(PREDICTORS),
        side_by_side: int = 1,
    ) -> FraudModel:
        """Fit a model on all rows outside the holdout. Only the logistic model needs scaling."""
        predictors = Predictors(self.predictors.medians, tuple(predictor_names))
        if kind == LOGISTIC:
            predictors = predictors.scaled_on(self.train)
        counts = self.train_counts
        return fit_model(
            kind, self.train, counts, predictors, self.settings, side_by_side
        )

    def fit_trees(self, side_by_side: int = 1) -> list[FraudModel]:
        """Fit both tree models together on all rows outside the holdout."""
        counts = self.train_counts
        return fit_tree_models(
            self.train, counts, self.predictors, self.settings, side_by_side
        )


def _materialize_predictions(
    model: FraudModel, rows: DataFrame, /, **tags
) -> DataFrame:
    """Materialize the labels, scores and predictions so that scoring runs only once."""
    tag_cols = [F.lit(value).alias(name) for name, value in tags.items()]
    scored_df = model.classify(rows)
    return materialize(
        scored_df.select(
            *tag_cols, LABEL, F.col(PROBABILITY).alias("score"), PREDICTION
        )
    )


def _get_incumbent_predictions(rows: DataFrame, *extra_cols: str) -> DataFrame:
    return rows.select(
        F.lit(INCUMBENT).alias("model"),
        *extra_cols,
        LABEL,
        present("model_pred").alias("score"),
        predicts_fraud("model_pred").alias(PREDICTION),
    ).dropna(subset="score")


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def evaluate_incumbent(rows: DataFrame) -> DataFrame:
    """Compute the incumbent model's metrics on the 'test' rows that it has scored."""
    return metrics.classification_metrics(
        _get_incumbent_predictions(rows.filter("split = 'test'"))
    )


def _get_fold_train_counts(data: TrainingSet, fold: int) -> ClassCounts | None:
    """Return the training folds' class counts, or None if they or ``fold`` lack a class."""
    val_counts = splits.compute_fold_sizes(data.counts, data.settings.folds)[fold]
    train_counts = data.counts.without(val_counts)
    return train_counts if train_counts.has_both and val_counts.has_both else None


def _predict_fold(data: TrainingSet, trees: bool, fold: int) -> DataFrame:
    """Return out-of-fold predictions from both tree models if ``trees``, else the logistic model.

    The result is empty if the training or validation data has only one class.
    """
    if (counts := _get_fold_train_counts(data, fold)) is None:
        return create_local_df(
            data.spark, [], {"model": "string", "fold": "int", **_PREDICTION_SCHEMA}
        )
    train_df = data.rows.filter(F.col("fold") != fold)
    val_df = data.rows.filter(F.col("fold") == fold)
    predictors = data.predictors
    if not trees and data.settings.scale_in_folds:
        predictors = predictors.scaled_on(train_df)
    fit_args = (train_df, counts, predictors, data.settings, data.settings.folds)
    models = fit_tree_models(*fit_args) if trees else [fit_model(LOGISTIC, *fit_args)]
    return _union_all(
        [
            _materialize_predictions(model, val_df, model=model.kind, fold=fold)
            for model in models
        ]
    )


def _build_fold_tasks(data: TrainingSet) -> list[Callable[[], DataFrame]]:
    """Build the cross-validation tasks, with tree models first because they take longest."""
    folds = range(data.settings.folds)
    return [
        partial(_predict_fold, data, trees, fold)
        for trees in (True, False)
        for fold in folds
    ]


def _build_cv_report(
    data: TrainingSet, prediction_dfs: Sequence[DataFrame]
) -> DataFrame:
    fold_sizes = [
        (
            kind,
            fold,
            data.counts.total,
            data.counts.frauds,
            fold_counts.total,
            fold_counts.frauds,
        )
        for kind in MODEL_KINDS
        for fold, fold_counts in enumerate(
            splits.compute_fold_sizes(data.counts, data.settings.folds)
        )
    ]
    count_schema = dict.fromkeys(
        ["total_rows", "total_frauds", "fold_rows", "fold_frauds"], "bigint"
    )
    folds_df = create_local_df(
        data.spark, fold_sizes, {"model": "string", "fold": "int", **count_schema}
    )
    auc_df = metrics.roc_auc(_union_all(prediction_dfs), ["model", "fold"])[
        "model", "fold", "roc_auc"
    ]
    return folds_df.join(auc_df, ["model", "fold"], "left").selectExpr(
        "*",
        "avg(roc_auc) OVER (PARTITION BY model) AS auc_mean",
        "stddev_pop(roc_auc) OVER (PARTITION BY model) AS auc_std",
    )


def cross_validate(data: TrainingSet) -> DataFrame:
    """Return each model's validation ROC-AUC per fold, with the mean and standard deviation."""
    return _build_cv_report(data, run_concurrently(data.spark, _build_fold_tasks(data)))


def _predict_fold_by_depth(
    data: TrainingSet, depths: Sequence[int], fold: int
) -> DataFrame:
    """Return out-of-fold predictions like ``_predict_fold``, for one forest per depth."""
    if (counts := _get_fold_train_counts(data, fold)) is None:
        return create_local_df(
            data.spark, [], {"depth": "int", "fold": "int", **_PREDICTION_SCHEMA}
        )
    train_df = data.rows.filter(F.col("fold") != fold)
    val_df = data.rows.filter(F.col("fold") == fold)
    settings = data.settings
    forests = fit_forests(
        depths, train_df, counts, data.predictors, settings, settings.folds
    )
    return _union_all(
        [
            _materialize_predictions(forests[depth], val_df, depth=depth, fold=fold)
            for depth in depths
        ]
    )


def tune_depth(
    data: TrainingSet, keys: Sequence[str], depths: Sequence[int]
) -> tuple[FraudModel, DataFrame]:
    """Cross-validate forest depths on the training rows and return the best model and a report.

    The depth with the highest mean ROC-AUC is selected, with ties going to the shallower forest.
    Only that forest is refitted on all training rows and evaluated on the holdout. The report has
    one row per depth and fold.
    """
    if not depths:
        raise ValueError("Name at least one depth to try")
    counts = data.train_counts
    folds = data.settings.folds
    fold_col = splits.fold_column(data.train, keys, counts, folds, data.settings.seed)
    cv_data = replace(
        data, rows=data.train.drop("split").withColumn("fold", fold_col), counts=counts
    )
    grid = {
        depth: replace(data.settings, forest_depth=depth) for depth in sorted(depths)
    }
    tasks = [
        partial(_predict_fold_by_depth, cv_data, list(grid), fold)
        for fold in range(folds)
    ]
    auc_df = metrics.roc_auc(
        _union_all(run_concurrently(data.spark, tasks)), ["depth", "fold"]
    )
    fold_aucs = {depth: {} for depth in grid}
    for row in auc_df.collect():
        fold_aucs[row.depth][row.fold] = row.roc_auc
    mean_aucs = {
        depth: fmean(aucs.values()) for depth, aucs in fold_aucs.items() if aucs
    }
    best_depth = max(grid, key=lambda depth: mean_aucs.get(depth, -1))
    best_model = replace(data, settings=grid[best_depth]).fit(FOREST)
    test_aucs = {
        best_depth: metrics.roc_auc(_materialize_predictions(best_model, data.test))
        .first()
        .roc_auc
    }
    rows = [
        (depth, fold, counts.total, data.test_size, fold_counts.total)
        + (
            fold_aucs[depth].get(fold),
            mean_aucs.get(depth),
            depth == best_depth,
            test_aucs.get(depth),
        )
        for depth in grid
        for fold, fold_counts in enumerate(splits.compute_fold_sizes(counts, folds))
    ]
    schema = {
        **dict.fromkeys(["max_depth", "fold"], "int"),
        **dict.fromkeys(["train_rows", "test_rows", "fold_rows"], "bigint"),
        **dict.fromkeys(["roc_auc", "auc_mean"], "double"),
        "is_best": "boolean",
        "test_auc": "double",
    }
    return best_model, create_local_df(data.spark, rows, schema)


def compare_models(data: TrainingSet) -> dict[str, DataFrame]:
    """Fit and cross-validate the three models, and compare them to the incumbent on one holdout.

    Returns ``model_comparison``, ``cross_validation``, ``confusion_matrices``, ``roc_curves``,
    ``daily_savings`` and ``feature_importances``.
    """
    models: dict[str, FraudModel] = {}

    def predict_holdout(trees: bool) -> DataFrame:
        concurrency = data.settings.folds
        fitted = (
            data.fit_trees(concurrency)
            if trees
            else [data.fit(LOGISTIC, side_by_side=concurrency)]
        )
        models.update({model.kind: model for model in fitted})
        return _union_all(
            [
                _materialize_predictions(model, data.test, model=model.kind)
                for model in fitted
            ]
        )

    holdout_tasks = [partial(predict_holdout, trees) for trees in (False, True)]
    results = run_concurrently(data.spark, holdout_tasks + _build_fold_tasks(data))
    predictions_df = _union_all(
        [_get_incumbent_predictions(data.test), *results[: len(holdout_tasks)]]
    )
    metrics_df, cv_df, roc_df = run_concurrently(
        data.spark,
        [
            lambda: metrics.classification_metrics(
                predictions_df, ["model"], PREDICTION
            ),
            lambda: _build_cv_report(data, results[len(holdout_tasks) :]),
            lambda: metrics.roc_curve(predictions_df, ["model"]),
        ],
    )
    models_df = create_local_df(
        data.spark,
        [
            (name, order, data.test_size)
            for order, name in enumerate(MODEL_ORDER, start=1)
        ],
        {"model": "string", "model_order": "int", "test_rows": "bigint"},
    )
    cv_summary_df = cv_df.filter("fold = 0").selectExpr(
        "model", "auc_mean AS cv_auc_mean", "auc_std AS cv_auc_std"
    )
    comparison_df = metrics.flag_best_model(
        models_df.join(metrics_df.drop("row_count", "fraud_count"), "model", "left")
        .fillna(0, [*OUTCOMES, *decision_metrics()])
        .join(cv_summary_df, "model", "left")
    )
    return {
        "model_comparison": comparison_df,
        "cross_validation": cv_df,
        "confusion_matrices": metrics.unpivot_confusion_counts(
            comparison_df, ["model"]
        ),
        "roc_curves": roc_df,
        "daily_savings": savings.cost_benefit(comparison_df),
        "feature_importances": feature_importance(
            data.spark, [models[k] for k in TREE_KINDS]
        ),
    }


def compute_feature_uplift(data: TrainingSet) -> DataFrame:
    """Fit a forest per ``FEATURE_SETS`` entry on one split and report its gain over 'supplied'."""

    def fit_and_predict(feature_set: str) -> DataFrame:
        predictor_names = FEATURE_SETS[feature_set]
        tags = {"feature_set": feature_set, "predictor_count": len(predictor_names)}
        return _materialize_predictions(
            data.fit(FOREST, predictor_names), data.test, **tags
        )

    prediction_dfs = run_concurrently(
        data.spark, [partial(fit_and_predict, name) for name in FEATURE_SETS]
    )
    group_cols = ["feature_set", "predictor_count"]
    metrics_df = materialize(
        metrics.classification_metrics(
            _union_all(prediction_dfs), group_cols, PREDICTION
        )
    )
    baseline_df = metrics_df.filter("feature_set = 'supplied'")
    return metrics_df.select(
        *group_cols,
        F.col("row_count").alias("test_rows"),
        "f1",
        "roc_auc",
        (F.col("f1") - baseline_df.select("f1").scalar()).alias("f1_gain"),
        (F.col("roc_auc") - baseline_df.select("roc_auc").scalar()).alias("auc_gain"),
    )


def backtest(
    features_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Backtest a random forest against the incumbent on each year after the first.

    Both the forest and the imputation medians are fitted on earlier years only.
    """
    spark = features_df.sparkSession
    dated_df = features_df.withColumn("year", F.year("return_time")).dropna(
        subset="year"
    )
    rows = materialize(
        select_model_columns(dated_df, [*RETURN_KEY, "model_pred", "year"])
    )
    yearly_stats = splits.split_summary(rows, "year").collect()
    periods, cumulative = [], ClassCounts(0, 0)
    for year, row_count, fraud_count, _ in sorted(yearly_stats):
        current = ClassCounts(row_count - fraud_count, fraud_count)
        if cumulative.total:
            periods.append((year, cumulative, current))
        cumulative = ClassCounts(
            cumulative.others + current.others, cumulative.frauds + current.frauds
        )

    rows = materialize_training_data(rows, RETURN_KEY, cumulative.total)

    def predict_year(year: int, counts: ClassCounts) -> DataFrame:
        train_df = rows.filter(F.col("year") < year)
        test_df = rows.filter(F.col("year") == year)
        predictors = Predictors.ignoring_empty(fit_predictor_medians(train_df))
        forest = fit_model(FOREST, train_df, counts, predictors, settings)
        return _materialize_predictions(forest, test_df, model=FOREST, year=year)

    tasks = [
        partial(predict_year, year, train)
        for year, train, _ in periods
        if train.has_both
    ]
    predictions_df = _union_all(
        [_get_incumbent_predictions(rows, "year"), *run_concurrently(spark, tasks)]
    )
    auc_by_year = metrics.roc_auc(predictions_df, ["model", "year"]).groupBy(
        F.col("year").alias("test_year")
    )
    auc_exprs = [
        F.max(F.when(F.col("model") == model, F.col("roc_auc"))).alias(f"{model}_auc")
        for model in (INCUMBENT, FOREST)
    ]
    sizes = [
        (year, train.total, train.frauds, test.total, test.frauds)
        for year, train, test in periods
    ]
    count_schema = dict.fromkeys(
        ["train_rows", "train_frauds", "test_rows", "test_frauds"], "bigint"
    )
    years_df = create_local_df(spark, sizes, {"test_year": "int", **count_schema})
    return years_df.join(auc_by_year.agg(*auc_exprs), "test_year", "left")
