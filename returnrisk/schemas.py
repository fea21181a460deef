"""Central definitions of table schemas, keys and the model's feature list."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from returnrisk.errors import MissingColumnsError

# IDs are only unique within a retailer, so every key includes retailer_id.
TRANSACTION_KEY = ["retailer_id", "transaction_id"]
RETURN_KEY = [*TRANSACTION_KEY, "item_id"]
LINE_KEY = [*RETURN_KEY, "sale"]
CUSTOMER_KEY = ["retailer_id", "customer_id"]
CUSTOMER_ITEM_KEY = [*CUSTOMER_KEY, "item_id"]

LABEL = "return_fraud"
INCUMBENT = "incumbent"
FEATURE_TABLE = "model_data_new"

# Model inputs in feature vector order: five from the source data, seven derived by this package.
SUPPLIED_FEATURES = ["return_rate", "num_pur", "num_ret", "amt_ret", "amount"]
DERIVED_FEATURES = [
    "num_true_ret",
    "return_to_purchase_ratio",
    "days_since_last_return",
    "item_repeat_return_ratio",
    "return_acceleration",
    "avg_return_amount",
    "high_value_return_flag",
]
FEATURES = [*SUPPLIED_FEATURES, *DERIVED_FEATURES]
FIRST_RETURN = "is_first_return"
PREDICTORS = [*FEATURES, FIRST_RETURN]


class FormField(NamedTuple):
    default: float
    minimum: float
    maximum: float | None = None


# Default value and inclusive bounds for each field of the manual entry form.
FORM_FIELDS = {
    "return_rate": FormField(1.0, 0.0, 1.0),
    "num_pur": FormField(15.0, 0.0),
    "num_ret": FormField(15.0, 0.0),
    "amt_ret": FormField(15004.86, 0.0),
    "amount": FormField(-999.99, -3000.0),
    "num_true_ret": FormField(7.0, 0.0),
    "return_to_purchase_ratio": FormField(0.47, 0.0),
    "days_since_last_return": FormField(73.88, 0.0),
    "item_repeat_return_ratio": FormField(0.5, 0.0, 1.0),
    "return_acceleration": FormField(0.0, -10.0, 10.0),
    "avg_return_amount": FormField(2143.55, 0.0),
    "high_value_return_flag": FormField(0.0, 0.0, 1.0),
}

RETURN_KEY_TYPES = {
    "retailer_id": "string",
    "transaction_id": "bigint",
    "item_id": "bigint",
}

_MODEL_DATA_SCHEMA = {
    **RETURN_KEY_TYPES,
    LABEL: "int",
    "model_pred": "double",
    **dict.fromkeys(SUPPLIED_FEATURES, "double"),
}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "transaction_lines": {
        "retailer_id": "string",
        "transaction_id": "bigint",
        "transaction_time": "timestamp_ntz",
        "item_id": "bigint",
        "sale": "string",
        "orig_transaction_id": "bigint",
        "amount": "double",
        "loaded_at": "timestamp_ntz",
    },
    "customer_links": {
        "retailer_id": "string",
        "transaction_id": "bigint",
        "customer_id": "bigint",
    },
    "model_data": _MODEL_DATA_SCHEMA,
    FEATURE_TABLE: {
        **_MODEL_DATA_SCHEMA,
        "num_true_ret": "bigint",
        "days_since_last_return": "double",
        "item_repeat_return_ratio": "double",
        "return_acceleration": "double",
        "return_to_purchase_ratio": "double",
        "avg_return_amount": "double",
        "high_value_return_flag": "int",
    },
    "score_log": {
        "score_id": "bigint",
        **RETURN_KEY_TYPES,
        "model_name": "string",
        "score": "double",
        "scored_at": "timestamp_ntz",
    },
    "feature_rows": {
        "row_id": "bigint",
        "retailer_id": "string",
        "submitted_at": "timestamp_ntz",
        "entry_mode": "string",
        **dict.fromkeys(FEATURES, "double"),
        LABEL: "int",
        "note": "string",
    },
    "upload_files": {
        "upload_id": "bigint",
        "file_name": "string",
        "uploaded_at": "timestamp_ntz",
        "threshold": "double",
        "csv_text": "string",
    },
    "prediction_log": {
        **RETURN_KEY_TYPES,
        LABEL: "boolean",
        "model_pred": "boolean",
        "return_rate": "double",
        "num_pur": "double",
        "num_ret": "double",
        "num_true_ret": "double",
        "amt_ret": "double",
        "amount": "double",
        "new_pred": "boolean",
    },
}


def quote_columns(names: Iterable[str]) -> list[str]:
    """Backtick-quote column names, since names read from files may contain special characters."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a DDL schema string for Spark's readers."""
    return ", ".join(
        f"{name} {dtype}"
        for name, dtype in zip(quote_columns(columns), columns.values())
    )


def require_columns(
    present: Iterable[str], expected: Iterable[str], subject: str
) -> None:
    """Raise ``MissingColumnsError`` listing every expected column that is not present."""
    available = set(present)
    missing = [name for name in expected if name not in available]
    if missing:
        raise MissingColumnsError(subject, missing)
