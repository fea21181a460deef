"""Test history features against manually calculated results."""

from datetime import date, timedelta

import pytest

from returnrisk.operators.features import (
    FeatureRules,
    build_features,
    high_value_threshold,
)
from returnrisk.operators.history import (
    compute_base_features,
    compute_return_history,
    running_return_counts,
)
from returnrisk.operators.returns import contested_transactions, get_customer_returns
from returnrisk.plans.features import build_return_features
from returnrisk.plans.history import SNAPSHOT_TABLE, monthly_customer_snapshots
from returnrisk.schemas import FEATURE_TABLE, RETURN_KEY, TABLE_SCHEMAS
from returnrisk.session import create_local_df
from returnrisk.sources.store import Store
from tests.made_up import START, make_line, write_tables
from tests.support import assert_same_rows, collect_rows, table

ONE_SECOND_IN_DAYS = 1 / 86400

# Each case is (key, return time, purchase time, expected), where expected is
# (count, days since oldest, item ratio, acceleration).
BOUNDARY_CASES = [
    (("A", 1, 10), "2021-01-01 12:00:00", "2020-12-20 12:00:00", (0, None, None, None)),
    (("A", 1, 11), "2021-01-01 12:00:00", "2020-12-20 12:00:00", (0, None, None, None)),
    (("A", 2, 10), "2021-02-01 12:00:00", "2021-02-01 11:55:01", (2, 31.0, 1.0, None)),
    (("A", 3, 10), "2021-04-01 12:00:00", None, (2, 90.0, 1.0, None)),
    (
        ("A", 4, 12),
        "2021-04-01 12:00:01",
        "2021-04-01 11:55:01",
        (3, 90 + ONE_SECOND_IN_DAYS, 0.0, 0.0),
    ),
    (("A", 5, 10), "2022-01-01 12:00:00", None, (4, 365.0, 2 / 3, -1.0)),
    (
        ("A", 6, 10),
        "2022-01-01 12:00:01",
        "2022-01-02 12:00",
        (3, 275 + ONE_SECOND_IN_DAYS, 2 / 3, -0.5),
    ),
    (("B", 1, 10), "2021-02-01 12:00:00", "2021-02-01 11:59:00", (0, None, None, None)),
    (("B", 2, 10), "2021-03-01 12:00:00", "2021-02-15 12:00:00", (0, None, None, None)),
    (("A", 7, 10), "2021-06-01 12:00:00", None, (0, None, None, None)),
]
HISTORY_FEATURES = list(TABLE_SCHEMAS[FEATURE_TABLE])[10:14]


@pytest.fixture
def boundary_tables(spark):
    """Build the boundary-case tables, linking every return to customer 1 except the last (unlinked)."""
    lines = []
    for (retailer, txn_id, item), return_time, purchase_time, _ in BOUNDARY_CASES:
        lines.append(
            make_line(
                txn_id, return_time, item, original=100 + txn_id, retailer=retailer
            )
        )
        if purchase_time:
            lines.append(
                make_line(100 + txn_id, purchase_time, item, "Y", retailer=retailer)
            )
    keys = [case[0] for case in BOUNDARY_CASES]
    links = [(retailer, txn_id, 1) for retailer, txn_id, _ in keys[:-1]]
    return (
        table(spark, "transaction_lines", lines),
        table(spark, "customer_links", links),
        table(spark, "model_data", keys),
    )


def test_history_features_at_window_boundaries(boundary_tables):
    features_df = build_features(*boundary_tables).table
    assert features_df.dtypes == list(TABLE_SCHEMAS[FEATURE_TABLE].items())
    expected = [(*key, *values) for key, _, _, values in BOUNDARY_CASES]
    assert_same_rows(features_df.select(*RETURN_KEY, *HISTORY_FEATURES), expected)


def test_applies_custom_feature_rules(boundary_tables):
    rules = FeatureRules(
        void_minutes=1, history_days=60, recent_days=30, anchor="latest"
    )
    features_df = build_features(*boundary_tables, rules).table.filter(
        "transaction_id = 4"
    )
    assert_same_rows(
        features_df.select(*HISTORY_FEATURES), [(2, ONE_SECOND_IN_DAYS, 0.0, 0.0)]
    )


def test_rejects_unknown_anchor_and_measure(boundary_tables):
    with pytest.raises(ValueError, match="anchor"):
        FeatureRules(anchor="newest")
    with pytest.raises(ValueError, match="num_voids"):
        compute_return_history(
            get_customer_returns(*boundary_tables[:2]), ["num_voids"]
        )


def test_running_counts_include_current_row_and_history_excludes_it(spark):
    lines_df = table(
        spark,
        "transaction_lines",
        [
            make_line(5, "2020-03-02 08:00:00"),
            make_line(4, "2021-05-19 13:00:00", 2, "Y"),
            make_line(4, "2021-05-19 13:00:00", 3, "Y"),
            make_line(3, "2021-05-19 13:03:20", 3, original=4),
            make_line(2, "2021-06-10 12:00:00", 4, "Y"),
            make_line(1, "2021-06-10 14:00:00", 4, original=2),
        ],
    )
    links_df = table(
        spark, "customer_links", [("A", txn_id, 9) for txn_id in range(1, 6)]
    )
    counts_df = running_return_counts(lines_df, links_df).orderBy("transaction_time")
    expected = [(1, 1), (0, 0), (0, 0), (1, 0), (1, 0), (2, 1)]
    assert collect_rows(counts_df.select("num_ret", "num_true_ret")) == expected
    history_df = compute_return_history(
        get_customer_returns(lines_df, links_df), ["num_true_ret"]
    )
    assert collect_rows(history_df.select("num_true_ret")) == [(0,)] * 3


def test_large_amount_outside_window_causes_no_precision_loss(spark):
    later = START + timedelta(400)
    lines = [
        make_line(1, START, 1, "Y", amount=1e15),
        make_line(1, START, 2, "Y", amount=0.1),
        make_line(1, START, 1, amount=-1e15),
        make_line(2, later, 1, amount=-0.01),
    ]
    links_df = table(spark, "customer_links", [("A", 1, 9), ("A", 2, 9)])
    features_df = compute_base_features(
        table(spark, "transaction_lines", lines), links_df
    )
    assert collect_rows(features_df.filter("transaction_id = 2")) == [
        ("A", 2, 1, 9, 0, 1, 0.01, None)
    ]


def test_supports_string_customer_ids(spark):
    lines_df = table(
        spark,
        "transaction_lines",
        [make_line(1, START), make_line(2, START + timedelta(1))],
    )
    schema = {**TABLE_SCHEMAS["customer_links"], "customer_id": "string"}
    links_df = create_local_df(spark, [("A", 1, "c-9"), ("A", 2, "c-9")], schema)
    history_df = compute_return_history(
        get_customer_returns(lines_df, links_df), ["num_true_ret"]
    )
    assert_same_rows(
        history_df.select("transaction_id", "num_true_ret"), [(1, 0), (2, 1)]
    )


def test_transaction_is_ambiguous_only_with_multiple_distinct_customers(spark):
    links = [
        ("A", 1, 5),
        ("A", 1, 5),
        ("A", 2, 5),
        ("A", 2, None),
        ("A", 3, 5),
        ("A", 3, 6),
    ]
    ambiguous_df = contested_transactions(table(spark, "customer_links", links))
    assert collect_rows(ambiguous_df) == [("A", 3, 5, 6)]


@pytest.mark.parametrize(
    ("amounts", "rules", "cut"),
    [
        (range(1, 21), FeatureRules(), 18),
        (range(-20, 0), FeatureRules(), -3),
        (range(-20, 0), FeatureRules(by_magnitude=True), 18),
        (range(1, 21), FeatureRules(top_share=0.5), 10),
        ([5, *[None] * 19], FeatureRules(), None),
        ([], FeatureRules(), None),
    ],
)
def test_high_value_threshold(spark, amounts, rules, cut):
    df = create_local_df(spark, [[amount] for amount in amounts], {"amount": "double"})
    assert high_value_threshold(df, rules) == cut


def test_rebuild_overwrites_partial_output_of_interrupted_run(
    spark, awkward_tables, tmp_path
):
    expected = collect_rows(build_return_features(spark, awkward_tables, tmp_path))
    (tmp_path / FEATURE_TABLE / "_SUCCESS").unlink()
    # Simulate a truncated Parquet file left by an interrupted write.
    (tmp_path / FEATURE_TABLE / "part-99999.parquet").write_bytes(b"PAR1")
    (tmp_path / "notes.txt").write_text("not the job's")
    assert_same_rows(build_return_features(spark, awkward_tables, tmp_path), expected)
    store = Store(spark, tmp_path)
    report = store.read("feature_report").first()
    assert (report["total_rows"], report["null_num_true_ret"]) == (len(expected), 0)
    assert store.read("contested_transactions").count() > 0
    assert (tmp_path / "notes.txt").exists()


def test_snapshot_rerun_overwrites_only_its_date_partition(spark, tmp_path):
    def write_source(name, *lines):
        links = [("A", 1, 9), ("A", 2, 9)]
        return write_tables(
            tmp_path / name, transaction_lines=lines, customer_links=links
        )

    def compute_monthly_counts(source_dir, **kwargs):
        snapshots_df = monthly_customer_snapshots(
            spark, source_dir, tmp_path / "out", **kwargs
        )
        return {
            day.month: count
            for day, count in collect_rows(
                snapshots_df["snapshot_date", "num_true_ret"]
            )
        }

    initial_lines = [
        make_line(1, "2023-01-31 23:59:59"),
        make_line(3, "2023-03-05", sale="Y"),
    ]
    assert compute_monthly_counts(write_source("first", *initial_lines)) == {
        2: 1,
        3: 1,
        4: 1,
    }
    assert (tmp_path / "out" / SNAPSHOT_TABLE / "snapshot_date=2023-03-01").is_dir()
    updated_source = write_source("second", *initial_lines, make_line(2, "2023-01-02"))
    assert compute_monthly_counts(updated_source, only=date(2023, 3, 1)) == {
        2: 1,
        3: 2,
        4: 1,
    }
    assert compute_monthly_counts(write_source("none"), only=date(2023, 4, 1)) == {
        2: 1,
        3: 2,
    }
    with pytest.raises(ValueError, match="first of a month"):
        compute_monthly_counts(updated_source, only=date(2023, 3, 2))
