"""Small test cases with hand-computed expected results."""

import math
from datetime import timedelta

import pytest

from returnrisk.plans import history, intake, investigations, preparation
from tests.made_up import NAN, START, make_line, write_tables
from tests.support import assert_same_rows, collect_rows


def day(days: int, seconds: int = 0):
    return START + timedelta(days, seconds)


def single_customer_links(*transaction_ids: int) -> list[tuple]:
    return [("A", transaction_id, 9) for transaction_id in transaction_ids]


def test_source_audit(spark, tmp_path):
    lines = [make_line(1, day(0), 1, "Y")] * 3 + [make_line(1, day(1), 2, "y")]
    lines += [make_line(2, day(2), 1, original=1), make_line(3, day(3), 1, original=8)]
    links = [
        ("A", 1, 5),
        ("A", 1, 6),
        ("A", 2, 5),
        ("A", 3, None),
        ("A", 4, 5),
        ("A", 5, 5),
    ]
    model_rows = [("A", 2, 1, 1), ("A", 6, 1, None), ("A", 7, 1, 2), ("B", 2, 1, 0)]
    source = write_tables(
        tmp_path, transaction_lines=lines, customer_links=links, model_data=model_rows
    )
    audit_df = intake.audit_source_tables(spark, source)
    checks_failed_once = "bad_sale_code several_times no_customer several_customers unmatched_original".split()
    checks_failed_twice = (
        "repeated_line link_without_lines entry_without_return no_label".split()
    )
    expected = [
        ("A", check, 1) for check in (*checks_failed_once, "return_without_entry")
    ]
    expected += [("A", check, 2) for check in checks_failed_twice] + [
        ("B", "entry_without_return", 1)
    ]
    assert audit_df.count() == 20
    assert_same_rows(audit_df.filter("offenders > 0"), expected)


def test_receipt_mismatches(spark, tmp_path):
    lines = [make_line(1, day(0), 1, "Y"), make_line(1, day(0), 2, "Y")]
    lines += [
        make_line(2, day(1), 1, original=1, amount=-5.0),
        make_line(3, day(4), 1, original=1, amount=2.5),
    ]
    lines += [make_line(2, day(1), 2, original=1)] * 2
    lines += [
        make_line(4, day(5), 3, original=1, amount=NAN),
        make_line(5, day(6), 3, original=8),
    ]
    lines += [make_line(6, day(7), 4, original=1, amount=-1e21)]
    mismatches_df = investigations.receipt_mismatches(
        spark, write_tables(tmp_path, transaction_lines=lines)
    )
    assert_same_rows(
        mismatches_df,
        [
            ("A", 1, 1, "returned_repeatedly", 2, day(1), day(4), 7.5),
            ("A", 1, 3, "not_on_receipt", 1, day(5), day(5), 0.0),
            ("A", 1, 4, "not_on_receipt", 1, day(7), day(7), 1e21),
        ],
    )


def test_orphan_returns(spark, tmp_path):
    purchases = [(1, day(0)), (3, day(2)), (2, day(2)), (5, day(6)), (6, day(9))]
    lines = [
        make_line(transaction_id, timestamp, 1, "Y")
        for transaction_id, timestamp in purchases
    ]
    lines += [
        make_line(4, day(2, 216)),
        make_line(5, day(6), original=99),
        make_line(5, day(6), item=2),
    ]
    lines += [make_line(7, day(9), original=1), make_line(8, day(9))]
    source = write_tables(
        tmp_path,
        transaction_lines=lines,
        customer_links=single_customer_links(*range(8)),
    )
    assert_same_rows(
        investigations.match_orphan_returns(spark, source),
        [
            ("A", 4, 1, 9, 2, day(2), 0.0025, True),
            ("A", 5, 1, 9, 2, day(2), 4.0, False),
            ("A", 5, 2, 9, None, None, None, False),
            ("A", 8, 1, None, None, None, None, False),
        ],
    )


def test_history_evidence(spark, tmp_path):
    lines = [
        make_line(1, day(0, -1)),
        make_line(2, day(0)),
        make_line(3, day(300), sale="Y"),
    ]
    lines += [
        make_line(4, day(300), original=3),
        make_line(5, day(365)),
        make_line(6, day(365)),
        make_line(7, day(400)),
    ]
    scores = [
        ("A", transaction_id, 1, 0, score)
        for transaction_id, score in [(2, 0.1), (5, 0.8), (6, 0.8), (7, NAN)]
    ]
    links = single_customer_links(*range(8))
    source = write_tables(
        tmp_path, transaction_lines=lines, customer_links=links, model_data=scores
    )
    assert_same_rows(
        investigations.return_history_evidence(spark, source),
        [
            ("A", 9, 5, 1, 0.8, 2, 1, False, 365.0),
            ("A", 9, 5, 1, 0.8, 4, 1, True, 65.0),
        ],
    )


def test_input_drift(spark, tmp_path):
    training_rows = [
        ("A", transaction_id, 1, 0, 0.5, rate)
        for transaction_id, rate in enumerate([1, 2, 3, 4, None])
    ]
    scoring_rows = [
        {"row_id": n, "return_rate": rate} for n, rate in enumerate([3, 9, NAN, None])
    ]
    source = write_tables(tmp_path, model_data=training_rows, feature_rows=scoring_rows)
    drift_df = preparation.scoring_input_drift(spark, source)
    assert_same_rows(
        drift_df.filter("feature IN ('return_rate', 'num_pur')"),
        [
            ("return_rate", 0.2, 0.5, 2.5, 6.0, 0.5),
            ("num_pur", 1.0, 1.0, None, None, None),
        ],
    )


def test_extreme_amounts_keep_precision_and_do_not_affect_later_windows(
    spark, tmp_path, both_group_sizes
):
    amounts = [-math.inf, -1e21, -1e-13, 1.7e308, 1e-300, -19.99, 0.0]
    lines = [
        make_line(n, day(400 * n), amount=amount) for n, amount in enumerate(amounts)
    ]
    lines += [
        make_line(2, day(800), sale="Y", amount=4e-13),
        make_line(9, day(801), amount=-2.0),
    ]
    source = write_tables(
        tmp_path,
        transaction_lines=lines,
        customer_links=single_customer_links(*range(10)),
    )
    features_df = history.trailing_year_base_features(spark, source).orderBy(
        "transaction_id"
    )
    refunds, rates = zip(*collect_rows(features_df["amt_ret", "return_rate"]))
    assert refunds == pytest.approx([*map(abs, amounts), 2 + 1e-13], rel=1e-14, abs=0)
    assert rates == pytest.approx([None, None, 0.25, None, None, None, None, 5e12])
