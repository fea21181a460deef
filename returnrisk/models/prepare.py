"""Feature preprocessing: median imputation, optional standardization and class weights."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.errors import TrainingDataError
from returnrisk.functions.decisions import is_labelled
from returnrisk.functions.features import is_first_return
from returnrisk.functions.numbers import present
from returnrisk.operators.distributions import fit_medians
from returnrisk.schemas import (
    FEATURES,
    FIRST_RETURN,
    LABEL,
    PREDICTORS,
    require_columns,
)

Medians = Mapping[str, float | None]


class Scale(NamedTuple):
    """A column's training mean (None if it has no values) and population standard deviation."""

    mean: float | None
    deviation: float

    def apply(self, value: Column) -> Column:
        return (value - F.lit(self.mean).cast("double")) / self.deviation


class ClassCounts(NamedTuple):
    """Row counts per class, indexed by label."""

    others: int
    frauds: int

    @classmethod
    def of(cls, rows: DataFrame) -> "ClassCounts":
        return cls(*rows.agg(*_class_count_exprs()).first())

    @property
    def total(self) -> int:
        return self.others + self.frauds

    @property
    def has_both(self) -> bool:
        return self.others > 0 and self.frauds > 0

    def without(self, subset: "ClassCounts") -> "ClassCounts":
        return ClassCounts(self.others - subset.others, self.frauds - subset.frauds)

    def require_both(self) -> None:
        if not self.has_both:
            raise TrainingDataError(
                "Training needs both classes, but found "
                f"{self.frauds} frauds and {self.others} non-frauds"
            )

    def balanced_weight(self) -> Column:
        """Return row weights that sum to the row count and give each class equal total weight."""
        num_classes = sum(count > 0 for count in self)
        return _value_for_label(
            [self.total / (num_classes * count) if count else None for count in self]
        )

    def boosting_weight(self) -> Column:
        """Return a weight of 1 for non-frauds and the non-fraud to fraud ratio for frauds."""
        return _value_for_label(
            [1.0, self.others / self.frauds if self.frauds else None]
        )


def _class_count_exprs() -> list[Column]:
    class_names = enumerate(ClassCounts._fields)
    return [
        F.count_if(F.col(LABEL) == label).alias(name) for label, name in class_names
    ]


def _value_for_label(values: Sequence[float | None]) -> Column:
    return F.get(F.array(*map(F.lit, values)), F.col(LABEL)).cast("double")


def select_model_columns(rows: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Filter to labelled returns and select ``extra_cols``, the label and the twelve features."""
    require_columns(rows.columns, [*extra_cols, LABEL, *FEATURES], "The training table")
    return rows.filter(is_labelled()).select(*extra_cols, LABEL, *FEATURES)


def with_class_weights(rows: DataFrame) -> DataFrame:
    """Filter to labelled returns and add ``balanced_weight`` and ``boosting_weight``."""
    counts = ClassCounts.of(rows)
    return rows.filter(is_labelled()).withColumns(
        {
            "balanced_weight": counts.balanced_weight(),
            "boosting_weight": counts.boosting_weight(),
        }
    )


def class_distribution(rows: DataFrame) -> DataFrame:
    """Return each class's row count, share of rows, rank by size and training weights."""
    unpivot_expr = (
        f"stack(2, 0, others, frauds, 1, frauds, others) AS ({LABEL}, own, rest)"
    )
    counts_df = rows.agg(*_class_count_exprs()).selectExpr(unpivot_expr)
    return counts_df.filter("own > 0").selectExpr(
        LABEL,
        "own AS row_count",
        "own / (own + rest) AS share",
        f"if(own > rest OR own = rest AND {LABEL} = 0, 1, 2) AS size_rank",
        "if(rest > 0, (own + rest) / (2 * own), 1D) AS balanced_weight",
        f"if({LABEL} = 1, rest / own, 1D) AS boosting_weight",
    )


def collect_medians(medians_df: DataFrame) -> Medians:
    """Collect the output of ``fit_medians``, one row per feature, into a dictionary."""
    return {row["feature"]: row["median_value"] for row in medians_df.collect()}


def fit_predictor_medians(rows: DataFrame) -> Medians:
    return collect_medians(
        fit_medians(rows.withColumn(FIRST_RETURN, is_first_return()), PREDICTORS)
    )


def impute_predictor(name: str, medians: Medians) -> Column:
    """Build the expression for one imputed predictor from the raw, unimputed input columns."""
    if name == FIRST_RETURN:
        return is_first_return()
    return F.coalesce(present(name), F.lit(medians[name]))


def impute(rows: DataFrame, medians: Medians) -> DataFrame:
    """Add ``is_first_return`` and impute missing feature values with precomputed medians."""
    require_columns(rows.columns, FEATURES, "The input")
    return rows.withColumns(
        {name: impute_predictor(name, medians) for name in PREDICTORS}
    )


def fit_scaling(
    train_df: DataFrame, columns: Sequence[str] = PREDICTORS
) -> dict[str, Scale]:
    """Compute means and standard deviations. Constant columns (min == max) get a scale of 1."""
    stats = train_df.selectExpr(
        *[f"struct(min({c}), max({c}), avg({c}), stddev_pop({c}))" for c in columns]
    ).first()
    return {
        name: (
            Scale(min_value, 1.0)
            if min_value == max_value
            else Scale(mean, stddev or 1.0)
        )
        for name, (min_value, max_value, mean, stddev) in zip(columns, stats)
    }


def standardize(rows: DataFrame, scaling: Mapping[str, Scale]) -> DataFrame:
    return rows.withColumns(
        {name: scale.apply(F.col(name)) for name, scale in scaling.items()}
    )
