"""Output table definitions for the streaming jobs, and helpers to read them between or during runs."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from returnrisk.errors import SourceError
from returnrisk.functions.decisions import OUTCOMES
from returnrisk.schemas import (
    CUSTOMER_KEY,
    LINE_KEY,
    RETURN_KEY,
    RETURN_KEY_TYPES,
    TABLE_SCHEMAS,
)
from returnrisk.sources.batches import BatchTable, UpsertTable, DeduplicatedTable
from returnrisk.sources.store import Destination, Store

LINES, SCORES = "transaction_lines", "score_log"

QUEUE_KEY = ["model_name", *RETURN_KEY]
MODEL_DAY_KEY = ["model_name", "score_date"]
HISTORY_FEATURES = {"num_true_ret": "bigint", "days_since_last_return": "double"}

_VOIDS_SCHEMA = {
    **RETURN_KEY_TYPES,
    "orig_transaction_id": "bigint",
    "return_time": "timestamp_ntz",
    "purchase_time": "timestamp_ntz",
    "gap_seconds": "double",
}
_COUNTS_SCHEMA = {
    **RETURN_KEY_TYPES,
    "loaded_at": "timestamp_ntz",
    "num_true_ret": "bigint",
}
_HISTORY_SCHEMA = {**RETURN_KEY_TYPES, **HISTORY_FEATURES, "merge_action": "string"}
_PROFILES_SCHEMA = {
    "retailer_id": "string",
    "customer_id": "bigint",
    "last_return_time": "timestamp_ntz",
    "num_ret": "bigint",
    "num_true_ret": "bigint",
    "amt_ret": "double",
}
_DAILY_ACTIVITY_SCHEMA = {
    "retailer_id": "string",
    "activity_date": "date",
    "purchase_lines": "bigint",
    "return_lines": "bigint",
    "purchased": "double",
    "refunded": "double",
    "late_lines": "bigint",
}
_QUEUE_SCHEMA = {
    name: TABLE_SCHEMAS[SCORES][name]
    for name in (*QUEUE_KEY, "score_id", "score", "scored_at")
}
_OUTCOMES_SCHEMA = {
    "model_name": "string",
    "score_date": "date",
    **dict.fromkeys(OUTCOMES, "bigint"),
}

_make_lines_table = partial(
    DeduplicatedTable, columns=TABLE_SCHEMAS[LINES], keys=LINE_KEY, time="loaded_at"
)
_scores = partial(
    DeduplicatedTable,
    columns=TABLE_SCHEMAS[SCORES],
    keys=["score_id"],
    time="scored_at",
)

OUTPUT_TABLES: dict[str, Callable[[Store, str], BatchTable]] = {
    "clean_lines": _make_lines_table,
    "quarantined_lines": _make_lines_table,
    "daily_activity": partial(
        UpsertTable,
        columns=_DAILY_ACTIVITY_SCHEMA,
        keys=["retailer_id", "activity_date"],
    ),
    "voids": partial(UpsertTable, columns=_VOIDS_SCHEMA, keys=RETURN_KEY),
    "customer_profiles": partial(
        UpsertTable, columns=_PROFILES_SCHEMA, keys=CUSTOMER_KEY
    ),
    "arrival_counts": partial(BatchTable, columns=_COUNTS_SCHEMA),
    "history_features": partial(UpsertTable, columns=_HISTORY_SCHEMA, keys=RETURN_KEY),
    "review_queue": partial(UpsertTable, columns=_QUEUE_SCHEMA, keys=QUEUE_KEY),
    "invalid_scores": _scores,
    "daily_model_outcomes": partial(
        UpsertTable, columns=_OUTCOMES_SCHEMA, keys=MODEL_DAY_KEY
    ),
}


def get_output_table(store: Store, name: str) -> BatchTable:
    return OUTPUT_TABLES[name](store, name)


def get_seen_keys_table(store: Store, job: str, feed: str) -> DeduplicatedTable:
    """Return a job's deduplication state: the keys it has processed from the line or score feed."""
    table_factory = {LINES: _make_lines_table, SCORES: _scores}[feed]
    key_schema = {
        key: TABLE_SCHEMAS[feed][key] for key in table_factory.keywords["keys"]
    }
    return table_factory(store, f"ledgers/{job}/seen", columns=key_schema)


def read_output_snapshot(
    spark: SparkSession, destination: Destination, name: str
) -> DataFrame:
    """Read one of ``OUTPUT_TABLES`` as of the last completed batch, with one current row per key."""
    store = Store(spark, destination)
    if name not in OUTPUT_TABLES or not store.path(name).exists():
        raise SourceError(f"No feed job keeps a table {name} in {store.location}")
    return get_output_table(store, name).read()
