"""Class-weighted MLlib fraud classifiers: logistic regression, random forest and boosted trees."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.errors import TrainingDataError
from returnrisk.functions.decisions import DEFAULT_THRESHOLD, predicted_class
from returnrisk.models.ensembles import (
    fit_binned,
    fit_binned_forests,
    fit_with_shared_bins,
)
from returnrisk.models.prepare import (
    ClassCounts,
    Medians,
    Scale,
    impute_predictor,
    fit_scaling,
)
from returnrisk.models.splits import (
    NUM_FOLDS,
    SEED,
    SAMPLE_WEIGHT_COL,
    TEST_FRACTION,
    bounded_sample,
)
from returnrisk.models.votes import build_batch_scorer
from returnrisk.operators.review import PREDICTION, PROBABILITY, apply_threshold
from returnrisk.schemas import FIRST_RETURN, LABEL, PREDICTORS, require_columns
from returnrisk.scratch import materialize, get_checkpoint_folder
from returnrisk.session import run_concurrently, create_local_df

LOGISTIC = "logistic"
FOREST = "forest"
BOOSTED = "boosted"
MODEL_KINDS = (LOGISTIC, FOREST, BOOSTED)
TREE_KINDS = (FOREST, BOOSTED)

# Minimum rows to justify a task. A random forest makes a few expensive passes; the other two
# models make hundreds of cheap passes, where every extra task adds overhead.
_MIN_TASK_ROWS = {LOGISTIC: 25_000, FOREST: 2_000, BOOSTED: 25_000}
_MAX_TASK_ROWS = {LOGISTIC: 1_000_000, FOREST: 1_000_000, BOOSTED: 4_000_000}

# Above this row count, trees are trained on binned blocks. MLlib's native fit has less startup
# overhead, but is slower per row and reads 1.5 KB per row in every random forest pass.
BINNED_FIT_ROWS = 100_000
# Task startup takes about as long as a boosting pass over this many binned rows.
_MIN_BINNED_BOOSTING_ROWS = 750_000

# A smaller sample could miss a class by chance.
_MIN_FIT_ROWS = 100

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for model training and evaluation.

    Medians are computed over all labelled returns, including the hold-out set, unless
    ``medians_from`` is "train". Cross-validation uses unscaled predictors for every model unless
    ``scale_in_folds`` is set. MLlib's boosting has no leaf regularisation, so each leaf must hold
    at least ``boosted_leaf_share`` of the training weight to avoid overfitting single fraud cases.

    Training uses all rows unless their count exceeds a positive ``max_fit_rows``, in which case it
    samples about that many. Medians, scaling, scores and metrics always cover every row.
    """

    seed: int = SEED
    test_share: float = TEST_FRACTION
    folds: int = NUM_FOLDS
    medians_from: str = "all"
    scale_in_folds: bool = False
    logistic_iterations: int = 1000
    logistic_tolerance: float = 1e-6
    forest_trees: int = 100
    forest_depth: int = 10
    boosted_trees: int = 100
    boosted_depth: int = 6
    boosted_leaf_share: float = 0.01
    learning_rate: float = 0.1
    split_bins: int = 64
    max_fit_rows: int = 0

    def __post_init__(self):
        if self.medians_from not in ("all", "train"):
            raise ValueError(
                f"medians_from must be 'all' or 'train', not {self.medians_from!r}"
            )
        if self.max_fit_rows and self.max_fit_rows < _MIN_FIT_ROWS:
            raise ValueError(
                f"max_fit_rows must be at least {_MIN_FIT_ROWS}, or 0 for all rows"
            )


@dataclass(frozen=True)
class Predictors:
    """Fitted imputation and scaling that transform input columns into a feature vector."""

    medians: Medians
    names: Sequence[str] = tuple(PREDICTORS)
    scaling: Mapping[str, Scale] | None = None

    def __post_init__(self):
        if invalid_names := [name for name in self.names if name not in PREDICTORS]:
            raise ValueError(f"Not allowed as predictors: {', '.join(invalid_names)}")
        if empty_features := [
            name for name in self.names if self.medians.get(name) is None
        ]:
            raise TrainingDataError(
                f"Features without any value: {', '.join(empty_features)}"
            )

    @classmethod
    def ignoring_empty(cls, medians: Medians) -> "Predictors":
        """Impute entirely missing features with a constant zero, so they carry no signal."""
        return cls(
            {name: 0.0 if value is None else value for name, value in medians.items()}
        )

    @property
    def inputs(self) -> list[str]:
        """The input columns required for scoring."""
        source_columns = [
            "days_since_last_return" if n == FIRST_RETURN else n for n in self.names
        ]
        return list(dict.fromkeys(source_columns))

    def scaled_on(self, train: DataFrame) -> "Predictors":
        imputed_df = train.select(
            *[impute_predictor(name, self.medians).alias(name) for name in self.names]
        )
        return Predictors(self.medians, self.names, fit_scaling(imputed_df, self.names))

    @cached_property
    def _filled(self) -> dict[str, Column]:
        return {name: impute_predictor(name, self.medians) for name in self.names}

    @cached_property
    def vector(self) -> Column:
        return self.vector_at_typical()

    def vector_at_typical(self, *fixed_features: str) -> Column:
        """Build the feature vector with ``fixed_features`` set to their medians."""
        return array_to_vector(F.array(*self.values(*fixed_features)))

    def values(self, *fixed_features: str) -> list[Column]:
        """Return the column expressions that make up ``vector_at_typical``."""
        values = [
            F.lit(self.medians[name]) if name in fixed_features else self._filled[name]
            for name in self.names
        ]
        if self.scaling:
            values = [
                self.scaling[name].apply(value)
                for name, value in zip(self.names, values)
            ]
        return values


def _ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition streams and inputs with few files; tree scoring costs far more than a shuffle."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if rows.isStreaming or len(rows.inputFiles()) < cores
        else rows
    )


@dataclass(frozen=True)
class FraudModel:
    """A fitted classifier and its preprocessing. Scoring never refits or modifies its input.

    ``train_counts`` holds the class counts of the training set. A loaded model also has the
    ``feature_rules`` that were saved with it.
    """

    kind: str
    classifier: ProbabilisticClassificationModel
    predictors: Predictors
    train_counts: ClassCounts | None = None
    feature_rules: Mapping | None = None

    @property
    def has_large_trees(self) -> bool:
        return (
            self.kind in TREE_KINDS and sum(self.train_counts or ()) > BINNED_FIT_ROWS
        )

    @cached_property
    def _batch_scorer(self) -> Callable[[Column], Column] | None:
        if (nodes := getattr(self.classifier, "nodes", None)) is None:
            return None
        tree_weights = self.classifier.treeWeights if self.kind == BOOSTED else None
        return build_batch_scorer(nodes, len(self.predictors.names), tree_weights)

    def with_probabilities(
        self, rows: DataFrame, fixed_features_by_column: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Add a fraud probability column per entry, holding its features at their medians."""
        require_columns(rows.columns, self.predictors.inputs, "The scoring input")
        rows = _ensure_parallelism(rows) if self.kind in TREE_KINDS else rows
        for name, fixed_features in fixed_features_by_column.items():
            if scorer := self._batch_scorer:
                rows = rows.withColumn(
                    name, scorer(F.array(*self.predictors.values(*fixed_features)))
                )
            else:
                features_df = rows.withColumn(
                    "_vector", self.predictors.vector_at_typical(*fixed_features)
                )
                scored_df = self.classifier.transform(features_df).drop("_vector")
                rows = scored_df.withColumn(name, vector_to_array("_chances")[1]).drop(
                    "_chances"
                )
        return rows

    def with_probability(self, rows: DataFrame, name: str = PROBABILITY) -> DataFrame:
        return self.with_probabilities(rows, {name: ()})

    def score(
        self, rows: DataFrame, threshold: Column | float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Add ``fraud_probability`` and ``fraud_prediction`` (positive at or above ``threshold``)."""
        return apply_threshold(self.with_probability(rows), threshold)

    def classify(self, rows: DataFrame) -> DataFrame:
        """Like ``score``, but predict the most probable class. Used for model comparison."""
        return self.with_probability(rows).withColumn(
            PREDICTION, predicted_class(PROBABILITY)
        )

    def importances(self) -> dict[str, float]:
        """Return a tree model's feature importances as fractions of its split gain."""
        if self.kind not in TREE_KINDS:
            raise ValueError(f"A {self.kind} model has no feature importances")
        importances = self.classifier.featureImportances.toArray().tolist()
        return dict(zip(self.predictors.names, importances))

    def ranked_importances(self) -> dict[str, float]:
        """Return feature importances in descending order, breaking ties by name."""
        return dict(
            sorted(self.importances().items(), key=lambda entry: (-entry[1], entry[0]))
        )

    def coefficients(self) -> dict[str, float]:
        """Return a logistic model's coefficient for each predictor, plus its intercept."""
        if self.kind != LOGISTIC:
            raise ValueError(f"A {self.kind} model has no coefficients")
        weights = zip(
            self.predictors.names, self.classifier.coefficients.toArray().tolist()
        )
        return {**dict(weights), "intercept": self.classifier.intercept}


def _build_estimator(
    kind: str, settings: TrainingSettings, rows: int, predictors: int
) -> ProbabilisticClassifier:
    if kind == LOGISTIC:
        # MLlib averages the loss, so an L2 penalty of 0.5 * ||w||^2 needs regParam = 1 / rows.
        return LogisticRegression(
            maxIter=settings.logistic_iterations,
            regParam=1 / rows,
            standardization=False,
            tol=settings.logistic_tolerance,
        )
    tree_params = {"seed": settings.seed, "maxBins": settings.split_bins}
    if kind == FOREST:
        return RandomForestClassifier(
            numTrees=settings.forest_trees,
            maxDepth=settings.forest_depth,
            featureSubsetStrategy=str(math.isqrt(predictors)),
            cacheNodeIds=True,
            **tree_params,
        )
    return GBTClassifier(
        maxIter=settings.boosted_trees,
        maxDepth=settings.boosted_depth,
        stepSize=settings.learning_rate,
        minWeightFractionPerNode=settings.boosted_leaf_share,
        **tree_params,
    )


def _choose_task_count(
    spark: SparkSession, kind: str, rows: int, side_by_side: int
) -> int:
    cores = math.ceil(spark.sparkContext.defaultParallelism / side_by_side)
    is_binned_boosting = kind == BOOSTED and rows > BINNED_FIT_ROWS
    min_task_rows = (
        _MIN_BINNED_BOOSTING_ROWS if is_binned_boosting else _MIN_TASK_ROWS[kind]
    )
    tasks_per_wave = min(math.ceil(rows / min_task_rows), cores)
    num_waves = math.ceil(rows / (_MAX_TASK_ROWS[kind] * cores))
    return max(tasks_per_wave * num_waves, 1)


def materialize_training_data(
    rows: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Materialize ``size`` labelled returns once, for reuse across fits on any subset.

    Rows are partitioned and sorted by a hash of their unique ``keys``, so bootstrap samples are
    reproducible even if the input layout changes or a lost partition is recomputed.
    """
    key_hash = F.xxhash64(*keys)
    num_tasks = _choose_task_count(rows.sparkSession, FOREST, size, side_by_side=1)
    return materialize(
        rows.repartition(num_tasks, key_hash).sortWithinPartitions(key_hash)
    )


def _sample_training_rows(
    train: DataFrame, counts: ClassCounts, settings: TrainingSettings
) -> tuple[DataFrame, int]:
    """Return training rows with sample weights, downsampled if needed, and the target row count."""
    counts.require_both()
    sample_size = min(counts.total, settings.max_fit_rows or counts.total)
    if sample_size == counts.total:
        return train.withColumn(SAMPLE_WEIGHT_COL, F.lit(1.0)), sample_size
    # Materialize the sample so the few training tasks do not have to scan the whole table.
    return (
        materialize(bounded_sample(train, counts, sample_size, settings.seed)),
        sample_size,
    )


def _label_and_weight_columns(kind: str, counts: ClassCounts) -> list[Column]:
    class_weight = (
        counts.boosting_weight() if kind == BOOSTED else counts.balanced_weight()
    )
    label = F.col(LABEL).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    return [label, (class_weight * F.col(SAMPLE_WEIGHT_COL)).alias("weight")]


def _build_unbinned_instances(
    kind: str, rows: DataFrame, counts: ClassCounts, predictors: Predictors
) -> DataFrame:
    """Build the input for a binned fit: label, weight and one column per predictor."""
    named_values = zip(predictors.names, predictors.values())
    feature_cols = [value.cast("double").alias(name) for name, value in named_values]
    return rows.select(*_label_and_weight_columns(kind, counts), *feature_cols)


def _should_use_binned_fit(counts: ClassCounts, settings: TrainingSettings) -> bool:
    return min(counts.total, settings.max_fit_rows or counts.total) > BINNED_FIT_ROWS


def _build_fraud_model(
    kind: str,
    classifier: ProbabilisticClassificationModel,
    predictors: Predictors,
    counts: ClassCounts,
) -> FraudModel:
    classifier.setProbabilityCol("_chances").setRawPredictionCol("").setPredictionCol(
        ""
    )
    return FraudModel(kind, classifier, predictors, counts)


def _fit_variants(
    kind: str,
    train: DataFrame,
    counts: ClassCounts,
    predictors: Predictors,
    variants: Sequence[TrainingSettings],
    side_by_side: int,
) -> list[FraudModel]:
    """Fit one model per settings variant. Only forests have multiple variants, one per depth."""
    spark, settings = train.sparkSession, variants[0]
    train, sample_size = _sample_training_rows(train, counts, settings)
    # Set the checkpoint directory so MLlib can truncate lineage during long fits.
    get_checkpoint_folder(spark)
    estimators = [
        _build_estimator(kind, variant, counts.total, len(predictors.names))
        for variant in variants
    ]
    for estimator in estimators:
        estimator.setFeaturesCol("_vector").setWeightCol("weight")
    num_tasks = _choose_task_count(spark, kind, sample_size, side_by_side)
    if kind in TREE_KINDS and _should_use_binned_fit(counts, settings):
        instances = _build_unbinned_instances(kind, train, counts, predictors)
        if len(estimators) > 1:
            models = fit_binned_forests(estimators, instances, num_tasks)
        else:
            models = [fit_binned(estimators[0], instances, num_tasks)]
    else:
        vector = predictors.vector.alias("_vector")
        instances = train.select(
            *_label_and_weight_columns(kind, counts), vector
        ).coalesce(num_tasks)
        if kind == BOOSTED:
            # Truncate lineage so the hundreds of boosting jobs do not each include the scan plan.
            instances = instances.checkpoint()
        models = run_concurrently(
            spark, [partial(est.fit, instances) for est in estimators]
        )
    return [
        _build_fraud_model(kind, classifier, predictors, counts)
        for classifier in models
    ]


def fit_model(
    kind: str,
    train: DataFrame,
    counts: ClassCounts,
    predictors: Predictors,
    settings: TrainingSettings = TrainingSettings(),
    side_by_side: int = 1,
) -> FraudModel:
    """Fit one of ``MODEL_KINDS``, giving both classes equal total weight.

    ``train`` is a subset of the output of ``materialize_training_data``, with the given class
    ``counts``; it is not recounted or reshuffled. ``side_by_side`` is the number of concurrent
    fits sharing the cluster.
    """
    if kind not in MODEL_KINDS:
        raise ValueError(f"Unknown model {kind!r}; choose from {MODEL_KINDS}")
    return _fit_variants(kind, train, counts, predictors, [settings], side_by_side)[0]


def fit_forests(
    depths: Sequence[int],
    train: DataFrame,
    counts: ClassCounts,
    predictors: Predictors,
    settings: TrainingSettings = TrainingSettings(),
    side_by_side: int = 1,
) -> dict[int, FraudModel]:
    """Fit one random forest per depth, as ``fit_model`` would. Large fits share data passes."""
    variants = [replace(settings, forest_depth=depth) for depth in depths]
    return dict(
        zip(
            depths,
            _fit_variants(FOREST, train, counts, predictors, variants, side_by_side),
        )
    )


def fit_tree_models(
    train: DataFrame,
    counts: ClassCounts,
    predictors: Predictors,
    settings: TrainingSettings = TrainingSettings(),
    side_by_side: int = 1,
) -> list[FraudModel]:
    """Fit each of ``TREE_KINDS``, as ``fit_model`` would. Large fits share the binned data."""
    spark = train.sparkSession
    if not _should_use_binned_fit(counts, settings):
        fit_args = (train, counts, predictors, settings, side_by_side)
        return run_concurrently(
            spark, [partial(fit_model, kind, *fit_args) for kind in TREE_KINDS]
        )
    train, sample_size = _sample_training_rows(train, counts, settings)
    fit_specs = [
        (
            _build_estimator(kind, settings, counts.total, len(predictors.names)),
            _build_unbinned_instances(kind, train, counts, predictors),
            _choose_task_count(spark, kind, sample_size, side_by_side),
        )
        for kind in TREE_KINDS
    ]
    models = zip(TREE_KINDS, fit_with_shared_bins(fit_specs))
    return [
        _build_fraud_model(kind, classifier, predictors, counts)
        for kind, classifier in models
    ]


def feature_importance(
    spark: SparkSession, models: Sequence[FraudModel], top: int | None = None
) -> DataFrame:
    """Rank each tree model's features by descending importance, optionally limited to ``top``."""
    rows = []
    for model in models:
        ranked_features = list(model.ranked_importances().items())
        rows += [
            (model.kind, *entry, rank)
            for rank, entry in enumerate(ranked_features[:top], start=1)
        ]
    schema = {
        "model": "string",
        "feature": "string",
        "importance": "double",
        "importance_rank": "int",
    }
    return create_local_df(spark, rows, schema)
