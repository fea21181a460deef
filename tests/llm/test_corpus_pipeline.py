import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from returnrisk.llm.corpus import TABLES
from returnrisk.scratch import materialize
from returnrisk.session import ARROW_TYPES
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, records


def write_tables(output_dir, **tables) -> str:
    for name, columns in TABLES.items():
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def test_each_stage_gives_expected_output_and_preserves_clean_documents(
    spark, tmp_path
):
    # The password, like all text here, is synthetic test data.
    clean = {n: random_text(n, 300) for n in range(20)} | {
        20: random_text(20, 60_000),
        None: random_text(21),
    }
    low_quality = {
        n: random_text(n).replace(" ", "### ") for n in range(30, 45)
    } | dict(enumerate(EDGE_CASE_TEXTS, 50))
    duplicates = {60: clean[1].upper(), 61: clean[20] + " more"}
    contaminated = {70: f"{random_text(70)} {random_text(71, 30)}"}
    secrets = {80: f"{random_text(80)} password: hunter22"}
    labels = [(n, 1) for n in range(20)] + [(n, 0) for n in range(30, 42)]
    tables_dir = write_tables(
        tmp_path, labels=labels, benchmark=[(1, random_text(71, 30))]
    )

    rows = [
        *(clean | low_quality | duplicates | contaminated | secrets).items(),
        (2, clean[2]),
    ]
    docs_df = source_df = documents(spark, rows)
    redacted = clean | {80: f"{random_text(80)} password: [SECRET]"}
    expected_by_stage = [
        clean | duplicates | contaminated | secrets,
        clean | contaminated | secrets,
        clean | secrets,
        redacted,
        redacted,
    ]
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=True
    ):
        assert docs_df.dtypes == source_df.dtypes
        docs_df = materialize(stage(spark, docs_df, tables_dir))
        actual = records(docs_df)
        assert {row["doc_id"]: row["text"] for row in actual} == expected, name
    assert len(actual) == len(redacted)
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in actual
    )


def test_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert result_df.columns == [
        *TABLES["documents"],
        "token_ids",
        "n_tokens",
        "round_trips",
    ]
    assert result_df.isEmpty()
