"""Helpers for building small test corpora. All texts are synthetic, generated from random letters."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.corpus import TABLES
from returnrisk.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "?!",
    "Ünï cödé 日本語 🙂 \x00 end",
    "a " * 40,
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key _value count document n_words kept rule target good fingerprint leader first bucket block "
    "spans start end rank digest owner repository seed item tokens coverage gram cost trusted "
    "score draw scope license token_ids n_tokens threshold perplexity"
).split()


def random_text(
    seed: int, num_words: int = 60, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_corpus_df(spark, table_name: str, rows) -> DataFrame:
    """Build a corpus DataFrame, padding short rows with nulls and adding conflicting columns."""
    num_columns = len(TABLES[table_name])
    df = create_local_df(
        spark,
        [(*row, *[None] * (num_columns - len(row))) for row in rows],
        TABLES[table_name],
    )
    return df.select(
        "*", *[F.lit("extra").alias(column) for column in CONFLICTING_COLUMN_NAMES]
    )


def documents(spark, rows) -> DataFrame:
    return make_corpus_df(spark, "documents", rows)


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Return (id, text) rows, adding edge-case texts, a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], start=1))
    return [*rows, rows[0], (2, random_text(-1)), (None, texts[-1])]


def records(df: DataFrame) -> list[dict]:
    return pa.table(df.toArrow()).to_pylist()
