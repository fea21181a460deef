import random
from fractions import Fraction
from itertools import accumulate, groupby

from returnrisk.operators.calibration import fit_calibration_bands
from returnrisk.plans.evaluation import calibrate_model_scores
from returnrisk.session import create_local_df
from tests.made_up import NAN, START, write_tables
from tests.support import assert_same_rows

COLUMNS = {"model": "string", "score": "double", "return_fraud": "int"}


def brute_force_bands(model, rows):
    """Yield reference calibration bands using the max-min formula for isotonic regression."""
    scores = sorted({score for _, score, _ in rows})
    labels = [
        [label for _, row_score, label in rows if row_score == score]
        for score in scores
    ]
    cum_rows, cum_frauds = ([0, *accumulate(map(agg, labels))] for agg in (len, sum))

    def fraud_rate(start, end):
        return Fraction(
            cum_frauds[end + 1] - cum_frauds[start], cum_rows[end + 1] - cum_rows[start]
        )

    def calibrate(index):
        ends = range(index, len(scores))
        return max(
            min(fraud_rate(start, end) for end in ends) for start in range(index + 1)
        )

    for band_id, (rate, members) in enumerate(
        groupby(range(len(scores)), calibrate), start=1
    ):
        indices = list(members)
        band_labels = [label for index in indices for label in labels[index]]
        min_score = scores[indices[0]]
        max_score = scores[indices[-1]]
        yield model, band_id, min_score, max_score, len(band_labels), sum(
            band_labels
        ), float(rate)


def test_bands_match_brute_force(spark, both_group_sizes):
    rng = random.Random(3)
    risk_fns = {
        "good": lambda s: s,
        "blind": lambda s: 0.3,
        "reversed": lambda s: 1 - s,
    }
    rows, expected = [], []
    for model, risk_fn in {**risk_fns, "no frauds": lambda s: 0}.items():
        scores = [rng.randrange(61) / 60 for _ in range(400)]
        model_rows = [
            (model, score, int(rng.random() < risk_fn(score))) for score in scores
        ]
        rows += model_rows
        expected += brute_force_bands(model, model_rows)
    assert_same_rows(
        fit_calibration_bands(create_local_df(spark, rows, COLUMNS)), expected
    )


def test_calibration_ignores_invalid_and_superseded_scores(spark, tmp_path):
    labeled_scores = [
        (0, -0.0),
        (0, 0.0),
        (1, 0.2),
        (0, 0.3),
        (1, 1.0),
        (1, NAN),
        (1, 1.5),
        (None, 0.1),
    ]
    model_data = [("A", txn_id, 1, *row) for txn_id, row in enumerate(labeled_scores)]
    score_log = [
        (1, "A", 2, 1, "shadow", 0.9, START),
        (2, "A", 2, 1, "shadow", 0.4, START),
    ]
    source = write_tables(tmp_path, model_data=model_data, score_log=score_log)
    expected = [
        ("incumbent", 1, 0.0, 0.0, 2, 0, 0.0),
        ("incumbent", 2, 0.2, 0.3, 2, 1, 0.5),
        ("incumbent", 3, 1.0, 1.0, 1, 1, 1.0),
        ("shadow", 1, 0.4, 0.4, 1, 1, 1.0),
    ]
    assert_same_rows(calibrate_model_scores(spark, source), expected)


def test_empty_input_produces_no_bands(spark, empty_tables):
    assert calibrate_model_scores(spark, empty_tables).isEmpty()
