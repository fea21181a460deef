"""Synthetic input tables for tests, with deliberate data quality issues."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from returnrisk.schemas import FEATURE_TABLE, FEATURES, TABLE_SCHEMAS
from returnrisk.session import ARROW_TYPES

NAN = float("nan")

# 02:30 on this date does not exist in the test session's time zone (DST gap).
START = datetime(2023, 3, 12, 2, 30)


def write_table(path: Path, table_name: str, rows) -> None:
    schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in TABLE_SCHEMAS[table_name].items()
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **rows) -> str:
    """Write every input table, leaving omitted tables empty and padding short rows with nulls."""
    for table_name in TABLE_SCHEMAS.keys() - {FEATURE_TABLE}:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(data_dir)


def make_line(
    txn_id,
    time,
    item=1,
    sale="N",
    original=None,
    amount=None,
    loaded=None,
    retailer="A",
):
    time = datetime.fromisoformat(time) if isinstance(time, str) else time
    return (retailer, txn_id, time, item, sale, original, amount, loaded or time)


def _random_timestamp(rng: random.Random) -> datetime:
    """Draw a timestamp so that intervals fall on, just inside or just outside each rule's boundary."""
    base = rng.choice([START, START, datetime(2023, 3, 1)])
    days = rng.choice([0, 0, 1, 90, 180, 275, 365, 366, 455, 640, 730])
    seconds = rng.choice([0, 0, 0, 1, 59, 120, 299, 300, 301, 3600])
    return base + timedelta(days, seconds, rng.choice([0, 0, 0, 1, -1]))


def _random_lines(
    rng: random.Random, retailer: str, num_txns: int, first_id: int
) -> list[tuple]:
    amounts = [19.99, -19.99, -5.0, -120.5, 0.1, 0.2, 0.0, 1e-7, None, NAN]
    lines_by_key = {}
    for txn_id in range(first_id, first_id + num_txns):
        default_time = _random_timestamp(rng)
        default_receipt = first_id + rng.randrange(num_txns + 5)
        for _ in range(rng.randint(1, 5)):
            item = rng.randrange(5)
            sale = rng.choice([*"YYYYNNNNN", "y", " N"])
            time = default_time if rng.random() < 0.7 else _random_timestamp(rng)
            receipts = [default_receipt] * 4 + [None, txn_id, txn_id - 1, first_id]
            original_txn_id = rng.choice(receipts) if sale != "Y" else None
            loaded_at = time + timedelta(
                hours=rng.choice([0, 1, 1, 1, 24, 25, 2000, 9000])
            )
            lines_by_key[txn_id, item, sale] = make_line(
                txn_id,
                time,
                item,
                sale,
                original_txn_id,
                rng.choice(amounts),
                loaded_at,
                retailer,
            )
    rows = list(lines_by_key.values())
    return rows + rng.choices(rows, k=len(rows) // 8)


def _random_links(
    rng: random.Random, retailer: str, num_txns: int, first_id: int
) -> list[tuple]:
    customer_ids = [7] * 6 + [-3, 0, 1, 2, 3, 4, 5, 2**62, None]
    return [
        (retailer, txn_id, rng.choice(customer_ids))
        for txn_id in range(first_id, first_id + num_txns + 3)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2]))
    ]


def _random_feature_rows(rng: random.Random) -> list[dict]:
    values = [None, NAN, 0.0, -0.0, 1.0, 0.5, -3000.0, -3000.5, 10.0, 11.0]
    rows = []
    for row_id in range(150):
        row = {name: rng.choice([*values, rng.gauss(0, 9)] * 2) for name in FEATURES}
        row |= {"num_ret": rng.choice([0.1, None]), "amt_ret": rng.choice([None, NAN])}
        row |= {"return_fraud": rng.choice([0, 0, 0, 1, None, 2]), "row_id": row_id}
        row |= {
            "entry_mode": rng.choice(["file", "form", "Form"]),
            "amount": rng.random(),
        }
        rows.append(row | {"submitted_at": _random_timestamp(rng)})
    return rows


def make_edge_case_rows(seed: int = 1) -> dict[str, list]:
    """Generate rows for every table except uploads, skewed so customer 7 has about half the lines."""
    rng = random.Random(seed)
    retailer_specs = [("A", 130, 1), (' b,"x"\n', 40, 1), ("", 15, 2**62), ("É", 2, -5)]
    lines = [row for spec in retailer_specs for row in _random_lines(rng, *spec)]
    keys = sorted({(row[0], row[1], row[3]) for row in lines if row[4] != "Y"}) + [
        ("Z", 1, 1)
    ]

    def random_score():
        edge_cases = [None, NAN, -0.1, 1.5, 0.0, -0.0, 1.0, 0.5, 0.35, 0.57, 0.58, 0.29]
        return rng.choice(edge_cases) if rng.random() < 0.5 else rng.random()

    def random_value():
        return rng.choice(
            [None, NAN, 0.0, -1.0, 1.0, 2.0, 3.0, round(rng.gauss(-9, 40), 2)]
        )

    def random_flag():
        return rng.choice([True, False, None])

    model_data = [
        (
            *key,
            rng.choice([0, 0, 0, 0, 1, 1, None, 2]),
            random_score(),
            *[random_value() for _ in range(5)],
        )
        for key in keys
        if rng.random() < 0.9
    ]
    models = ["shadow", "shadow", "Shadow", "incumbent"]
    score_log = [
        (
            event_id,
            *rng.choice(keys),
            rng.choice(models),
            random_score(),
            START + timedelta(event_id % 3),
        )
        for event_id in rng.sample(range(5000), 700)
    ]
    non_fraud_key = next(row[:3] for row in model_data if row[3] == 0)
    score_log += [*score_log[:40], (-1, *non_fraud_key, "lonely", 0.9, START)]
    predictions = [
        (
            *[part if rng.random() < 0.9 else None for part in rng.choice(keys)],
            *[
                random_flag(),
                random_flag(),
                *[random_value() for _ in range(6)],
                random_flag(),
            ],
        )
        for _ in range(120)
    ]
    return {
        "transaction_lines": lines,
        "customer_links": [
            row
            for spec in [*retailer_specs, ("Y", 1, 1)]
            for row in _random_links(rng, *spec)
        ],
        "model_data": model_data,
        "score_log": score_log,
        "feature_rows": _random_feature_rows(rng),
        "prediction_log": predictions + predictions[:10],
    }


def make_learnable_rows(num_rows: int = 600, seed: int = 2) -> list[dict]:
    """Generate feature rows where ``num_true_ret`` predicts fraud and ``num_ret`` is constant."""
    rng = random.Random(seed)
    rows = []
    for row_id in range(num_rows):
        is_fraud = rng.random() < 0.2
        row = {
            name: rng.choice([None, NAN, *[rng.gauss(0, 1)] * 9]) for name in FEATURES
        }
        row |= {
            "num_true_ret": rng.gauss(3 * is_fraud, 1),
            "num_ret": 0.1,
            "row_id": row_id,
        }
        row |= {
            "return_fraud": int(is_fraud) if row_id % 10 else None,
            "note": f'a,"b"\n{row_id}',
        }
        mode = "file" if row_id % 7 else "form"
        rows.append(row | {"entry_mode": mode, "submitted_at": _random_timestamp(rng)})
    return rows
