"""Trailing-year purchase and return history per customer, as of each line."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions import dollars
from returnrisk.functions.numbers import ratio
from returnrisk.functions.times import epoch_micros
from returnrisk.operators import trailing
from returnrisk.operators.ordered import max_fold, min_fold, with_running_aggregates
from returnrisk.operators.returns import (
    PURCHASE,
    RETURN,
    attach_customer,
    is_purchase,
    is_return,
    is_void,
    get_classified_returns,
    get_purchase_lines,
    get_sale_lines,
)
from returnrisk.operators.skew import (
    apply_by_group_size,
    find_skewed_keys,
    materialize_if_needed,
)
from returnrisk.operators.trailing import EVENT_TIME_COL, Measure, Span
from returnrisk.schemas import CUSTOMER_KEY, CUSTOMER_ITEM_KEY, LINE_KEY, RETURN_KEY
from returnrisk.scratch import materialize

HISTORY_DAYS = 365
RECENT_DAYS = 90

TRANSACTION_COUNTS = ("total_true_returns", "returns_last_90", "returns_91_365")
COUNT_MEASURES = ("num_true_ret", "repeat_item_returns", *TRANSACTION_COUNTS)
RECENCY_MEASURES = ("days_since_latest_return", "days_since_oldest_return")
MEASURES = (*COUNT_MEASURES, *RECENCY_MEASURES)


def _is_true_return() -> Column:
    return ~F.col("is_void")


def _with_adjacent_line_times(
    returns: DataFrame, keys: Sequence[str], small_groups: bool
) -> DataFrame:
    """Add the times of the previous and next non-void lines in the same transaction."""
    true_return_time = F.when(_is_true_return(), F.col(EVENT_TIME_COL))
    return with_running_aggregates(
        returns,
        keys,
        [EVENT_TIME_COL, "item_id"],
        before={"_previous": max_fold(true_return_time)},
        after={"_next": min_fold(true_return_time)},
        small_groups=small_groups,
    )


def _count_distinct_transactions(window: Span) -> Measure:
    """Count distinct transactions with a non-void line in the window.

    A transaction's lines may have different timestamps. Consecutive lines at most one window
    length apart keep it in the window continuously, so only the first line of such a run
    increments the count and only the last decrements it.
    """

    def is_run_boundary(neighbour_col: str) -> Column:
        gap_exceeds_window = (
            F.abs(F.col(neighbour_col) - F.col(EVENT_TIME_COL)) > window.length
        )
        return (_is_true_return() & F.coalesce(gap_exceeds_window, F.lit(True))).cast(
            "int"
        )

    return trailing.net_total(
        is_run_boundary("_previous"), is_run_boundary("_next"), window
    )


def _build_customer_measures(
    names: Sequence[str], days: int, recent_days: int
) -> dict[str, Measure]:
    window = Span.before(days)
    factories = {
        "num_true_ret": lambda: trailing.count(_is_true_return(), window),
        "total_true_returns": lambda: _count_distinct_transactions(window),
        "returns_last_90": lambda: _count_distinct_transactions(
            Span.before(recent_days)
        ),
        "returns_91_365": lambda: _count_distinct_transactions(
            Span.before(days, skip_days=recent_days)
        ),
        "days_since_latest_return": lambda: trailing.age_of_latest(
            _is_true_return(), window
        ),
        "days_since_oldest_return": lambda: trailing.age_of_oldest(
            _is_true_return(), window
        ),
    }
    return {name: factory() for name, factory in factories.items() if name in names}


def compute_return_history(
    returns: DataFrame,
    measures: Iterable[str] = MEASURES,
    days: int = HISTORY_DAYS,
    recent_days: int = RECENT_DAYS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """For each return, aggregate the customer's true returns over the preceding ``days``.

    Takes the output of ``get_customer_returns``. Outputs the return key, ``customer_id``,
    ``return_time``, ``is_void``, any extra columns in ``keep``, and the requested measures:

    - ``num_true_ret``: number of lines.
    - ``repeat_item_returns``: number of lines with the same item as this return.
    - ``total_true_returns``: number of distinct transactions.
    - ``returns_last_90``, ``returns_91_365``: transactions within and beyond ``recent_days``.
    - ``days_since_latest_return``, ``days_since_oldest_return``: null without history.

    Lines with the same timestamp as the return are excluded. Voids get history measures but
    never contribute to them. A return without a customer has an empty history.
    """
    names = list(measures)
    if unknown := [name for name in names if name not in MEASURES]:
        raise ValueError(f"Unknown history measures {unknown}; choose from {MEASURES}")
    if days <= 0 or recent_days <= 0:
        raise ValueError(
            "The history and its recent part must both be at least a day long"
        )
    customer_measures = _build_customer_measures(names, days, min(recent_days, days))
    steps = {}
    if any(name in TRANSACTION_COUNTS for name in names):
        steps[*CUSTOMER_KEY, "transaction_id"] = _with_adjacent_line_times
    if "repeat_item_returns" in names:
        item_measures = {
            "repeat_item_returns": trailing.count(_is_true_return(), Span.before(days))
        }
        steps[tuple(CUSTOMER_ITEM_KEY)] = partial(
            trailing.add_measures, measures=item_measures
        )
    if customer_measures:
        steps[tuple(CUSTOMER_KEY)] = partial(
            trailing.add_measures, measures=customer_measures
        )

    def apply_steps(df: DataFrame, small_groups: bool) -> DataFrame:
        # Even for a skewed customer, most transaction and item groups are too small to need splitting.
        skewed_keys = [] if small_groups else find_skewed_keys(df, list(steps))
        for i, (keys, step) in enumerate(steps.items()):
            step_input = materialize_if_needed(df, keys not in skewed_keys) if i else df
            df = step(step_input, keys, small_groups=keys not in skewed_keys)
        return df

    passthrough_cols = [*RETURN_KEY, "customer_id", "return_time", "is_void", *keep]
    events = materialize(
        returns.select(
            *passthrough_cols, epoch_micros("return_time").alias(EVENT_TIME_COL)
        )
    )
    has_customer = F.col("customer_id").isNotNull()
    return (
        apply_by_group_size(events.filter(has_customer), CUSTOMER_KEY, apply_steps)
        .unionByName(events.filter(~has_customer), allowMissingColumns=True)
        .select(*passthrough_cols, *names)
        .fillna(0, [name for name in names if name in COUNT_MEASURES])
    )


def running_return_counts(
    lines: DataFrame, links: DataFrame, days: int = HISTORY_DAYS
) -> DataFrame:
    """Count trailing-window returns, with and without voids, for each line with a customer.

    Unlike in ``compute_return_history``, the window includes the current line.
    """
    purchases = get_purchase_lines(lines).select(
        *RETURN_KEY,
        F.lit(PURCHASE).alias("sale"),
        "transaction_time",
        F.lit(False).alias("_true"),
    )
    returns = get_classified_returns(lines).select(
        *RETURN_KEY,
        F.lit(RETURN).alias("sale"),
        F.col("return_time").alias("transaction_time"),
        _is_true_return().alias("_true"),
    )
    customer_lines = attach_customer(purchases.unionByName(returns), links, "inner")
    window = Span.through(days)
    counts = {
        "num_ret": trailing.count(is_return(), window),
        "num_true_ret": trailing.count(F.col("_true"), window),
    }
    events = materialize(
        customer_lines.withColumn(EVENT_TIME_COL, epoch_micros("transaction_time"))
    )
    with_counts = trailing.add_measures(events, CUSTOMER_KEY, counts)
    return with_counts.select(*LINE_KEY, "customer_id", "transaction_time", *counts)


def _materialize_customer_lines(
    lines: DataFrame, links: DataFrame, *extra_cols: str
) -> DataFrame:
    projected = lines.select(*LINE_KEY, "transaction_time", *extra_cols)
    customer_lines = attach_customer(get_sale_lines(projected), links, "inner")
    return materialize(
        customer_lines.withColumn(
            EVENT_TIME_COL, epoch_micros("transaction_time")
        ).drop("transaction_time")
    )


def _compute_trailing_totals(
    customer_lines: DataFrame, values: Mapping[str, Column], days: int
) -> DataFrame:
    totals = {
        name: trailing.total(value, Span.through(days))
        for name, value in values.items()
    }
    with_totals = trailing.add_measures(
        customer_lines, CUSTOMER_KEY, totals, wanted=is_return()
    )
    return with_totals.select(*RETURN_KEY, "customer_id", *totals)


def _line_count_exprs() -> dict[str, Column]:
    return {"num_pur": is_purchase().cast("int"), "num_ret": is_return().cast("int")}


def compute_base_counts(
    lines: DataFrame, links: DataFrame, days: int = HISTORY_DAYS
) -> DataFrame:
    """Compute ``num_pur`` and ``num_ret`` as in ``compute_base_features``, without needing amounts."""
    return _compute_trailing_totals(
        _materialize_customer_lines(lines, links), _line_count_exprs(), days
    )


def compute_base_features(
    lines: DataFrame, links: DataFrame, days: int = HISTORY_DAYS
) -> DataFrame:
    """Compute trailing purchase and return counts, refund total and dollar return rate.

    Outputs one row per return with a customer. The window includes the return itself, and voids
    count as returns.
    """
    customer_lines = _materialize_customer_lines(lines, links, "amount")
    (bands,) = customer_lines.agg(F.collect_set(dollars.amount_band())).first()
    values, sums = _line_count_exprs(), {}
    for kind, condition in {"refunded": is_return(), "spent": is_purchase()}.items():
        band_cols = {band: f"{kind}_{i}" for i, band in enumerate(bands)}
        values |= {
            name: F.when(condition, dollars.units(band))
            for band, name in band_cols.items()
        }
        sums[kind] = dollars.units_to_dollars(
            {band: F.col(name) for band, name in band_cols.items()}
        )
    return _compute_trailing_totals(customer_lines, values, days).select(
        *RETURN_KEY,
        "customer_id",
        *_line_count_exprs(),
        sums["refunded"].alias("amt_ret"),
        ratio(sums["refunded"], sums["spent"]).alias("return_rate"),
    )


def compare_void_cutoffs(
    returns: DataFrame, cutoffs: Sequence[int], days: int = HISTORY_DAYS
) -> DataFrame:
    """Compare void counts and history sizes across void cutoffs (in minutes) in one pass."""
    void_flags = {f"void_{minutes}": is_void(minutes) for minutes in cutoffs}
    events = materialize(
        returns.withColumns(void_flags).select(
            *RETURN_KEY,
            "customer_id",
            epoch_micros("return_time").alias(EVENT_TIME_COL),
            *void_flags,
        )
    )
    counts = {
        f"history_{minutes}": trailing.count(
            ~F.col(f"void_{minutes}"), Span.before(days)
        )
        for minutes in cutoffs
    }
    has_customer = F.col("customer_id").isNotNull()
    with_counts = (
        trailing.add_measures(events.filter(has_customer), CUSTOMER_KEY, counts)
        .unionByName(events.filter(~has_customer), allowMissingColumns=True)
        .fillna(0, list(counts))
    )
    cutoff_stats = [
        F.struct(
            F.lit(minutes).alias("cutoff_minutes"),
            F.count("*").alias("return_lines"),
            F.count_if(f"void_{minutes}").alias("void_lines"),
            F.count_if(F.col(f"history_{minutes}") == 0).alias("lines_without_history"),
            F.avg(f"history_{minutes}").alias("avg_num_true_ret"),
        )
        for minutes in cutoffs
    ]
    return with_counts.agg(F.array(*cutoff_stats).alias("effects")).select(
        F.inline("effects")
    )
