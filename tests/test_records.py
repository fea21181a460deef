import pytest

from returnrisk.errors import MissingColumnsError
from returnrisk.operators.quality import profile_columns
from returnrisk.operators.records import from_records, build_prediction_records
from returnrisk.plans.intake import conform_prediction_records
from returnrisk.schemas import FEATURES, FORM_FIELDS, TABLE_SCHEMAS
from returnrisk.session import create_local_df
from returnrisk.sources.store import Store
from tests.made_up import NAN, write_tables
from tests.support import collect_rows

KEY = {"retailer_id": "A", "transaction_id": 1, "item_id": 2}


def make_prediction_record(spark, type_overrides=None, **fields):
    record = KEY | fields
    schema = TABLE_SCHEMAS["prediction_log"] | (type_overrides or {})
    log_df = create_local_df(
        spark, [list(record.values())], {name: schema[name] for name in record}
    )
    return build_prediction_records(log_df).first().asDict()


@pytest.mark.parametrize("label", [True, False])
@pytest.mark.parametrize("incumbent", [True, False])
@pytest.mark.parametrize("newer", [True, False, None])
def test_is_correct_prefers_new_pred_over_model_pred(spark, label, incumbent, newer):
    record = make_prediction_record(
        spark, return_fraud=label, model_pred=incumbent, new_pred=newer
    )
    assert record["is_correct"] is ((incumbent if newer is None else newer) == label)


@pytest.mark.parametrize(
    ("returned", "bought", "rate"),
    [
        (3, 12, 0.25),
        (0, 8, 0),
        (4, 0, None),
        (0, 0, None),
        (1, 3, 1 / 3),
        (6, 3, 2),
        (1, -2, -0.5),
    ],
)
def test_true_return_rate(spark, returned, bought, rate):
    assert (
        make_prediction_record(spark, num_true_ret=returned, num_pur=bought)[
            "true_return_rate"
        ]
        == rate
    )


def test_missing_columns_use_defaults(spark):
    expected = ["A", 1, 2, False, False, *[0.0] * 6, None, True, None]
    assert list(make_prediction_record(spark).values()) == expected


def test_provided_fields_are_preserved(spark):
    values = ["B", 7, 8, True, True, 0.4, 25.0, 9.0, 3.0, 310.5, -42.0, False]
    fields = dict(zip(TABLE_SCHEMAS["prediction_log"], values))
    assert make_prediction_record(spark, **fields) == fields | {
        "is_correct": False,
        "true_return_rate": 0.12,
    }


@pytest.mark.parametrize(
    ("score", "decision"), [(0.2, False), (0.5, True), (NAN, False)]
)
def test_logged_probability_is_thresholded_not_cast(spark, score, decision):
    assert (
        make_prediction_record(spark, {"model_pred": "double"}, model_pred=score)[
            "model_pred"
        ]
        is decision
    )


def test_key_columns_are_required(spark):
    with pytest.raises(MissingColumnsError, match="transaction_id, item_id"):
        build_prediction_records(
            create_local_df(spark, [["A"]], {"retailer_id": "string"})
        )


def test_records_with_null_keys_are_quarantined(spark, tmp_path):
    source = write_tables(tmp_path / "in", prediction_log=[("A", 1, 2), ("A", None, 3)])
    assert conform_prediction_records(spark, source, tmp_path).count() == 1
    assert collect_rows(
        Store(spark, tmp_path).read("keyless_predictions", ["item_id"])
    ) == [(3,)]


def test_from_records_fills_defaults_and_preserves_provided_values(spark):
    default_row, partial_row = from_records(
        spark, [{}, {"return_rate": 7, "amount": None}]
    ).collect()
    assert [default_row[name] for name in FEATURES] == [
        field.default for field in FORM_FIELDS.values()
    ]
    assert (
        partial_row["row_id"],
        partial_row["return_rate"],
        partial_row["defaults_used"],
    ) == (2, 7.0, 11)
    with pytest.raises(ValueError, match="retrun_rate"):
        from_records(spark, [{"retrun_rate": 1}])


def test_profile_can_filter_to_columns_with_missing_values(spark):
    df = create_local_df(
        spark, [(1, NAN), (2, 3.0)], {"full": "int", "with.gap": "double"}
    )
    assert collect_rows(profile_columns(df, only_missing=True)) == [
        ("with.gap", 2, "double", 2, 1, 0.5)
    ]
