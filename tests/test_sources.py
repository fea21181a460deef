import sqlite3
from contextlib import closing
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from returnrisk.errors import ConfigurationError, MissingColumnsError, SourceError
from returnrisk.plans import features, features_sql
from returnrisk.plans.intake import SOURCE_TABLES, ingest_tables
from returnrisk.scratch import materialize, scratch_scope, get_checkpoint_folder
from returnrisk.sources.sqlite import TABLE_ALIASES, SqliteSource
from returnrisk.sources.store import Store
from returnrisk.sources.tables import CatalogSource, FolderSource, load_table
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


def run_script(path: Path, script: str) -> Path:
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(script)
    return path


def copy_to_database(path: Path, table_name: str, df) -> None:
    def to_sqlite_value(value):
        return value.isoformat(sep=" ") if isinstance(value, datetime) else value

    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(f"CREATE TABLE {table_name} ({', '.join(df.columns)})")
        insert_sql = (
            f"INSERT INTO {table_name} VALUES ({', '.join('?' * len(df.columns))})"
        )
        connection.executemany(
            insert_sql, [list(map(to_sqlite_value, row)) for row in collect_rows(df)]
        )


def test_ingest_is_lossless_and_idempotent(spark, awkward_tables, tmp_path):
    folder_source, db_path = (
        FolderSource(spark, awkward_tables),
        tmp_path / "shop #1?.db",
    )
    for name in SOURCE_TABLES:
        copy_to_database(db_path, name, folder_source.read(name))
    db_before = db_path.read_bytes()
    for _ in range(2):
        report_df = ingest_tables(
            SqliteSource(spark, db_path, rows_per_task=200), tmp_path / "out"
        )
    expected = []
    for name in SOURCE_TABLES:
        source_df = folder_source.read(name)
        stored_df = Store(spark, tmp_path / "out").scan(name)
        assert stored_df.dtypes == source_df.dtypes
        assert_same_rows(stored_df, source_df)
        for position, (column, values) in enumerate(
            zip(source_df.columns, zip(*collect_rows(source_df))), start=1
        ):
            counts = len(values), values.count(None), len(set(values) - {None})
            expected.append((name, column, position, *counts))
    assert_same_rows(report_df, expected)
    assert db_path.read_bytes() == db_before


def test_builds_features_from_sqlite_with_minimal_line_schema(
    spark, awkward_tables, tmp_path
):
    folder_source = FolderSource(spark, awkward_tables)
    db_path = tmp_path / "shop.db"
    tables = folder_source.lines(), folder_source.links(), folder_source.model_data()
    for name, df in zip(SOURCE_TABLES, tables):
        copy_to_database(db_path, TABLE_ALIASES.get(name, name), df)
    source = SqliteSource(spark, tmp_path)
    features_df = features.build_return_features(spark, source)
    assert_matches_sql(features_df, features_sql.RETURN_FEATURES, awkward_tables)
    with pytest.raises(MissingColumnsError, match="amount, loaded_at"):
        ingest_tables(source, tmp_path / "out")
    assert not (tmp_path / "out").exists()
    assert ingest_tables(source, bare_lines=True).count() == 19


def test_tables_are_partitioned_evenly_by_sparse_or_composite_keys(spark, tmp_path):
    script = """
        CREATE TABLE sparse (id INTEGER PRIMARY KEY, name TEXT, size REAL);
        INSERT INTO sparse VALUES (-9223372036854775808, 'a', 1), (1, ' b', 2.5), (2, NULL, NULL),
            (3, '', 0), (9223372036854775807, 'e', -1);
        CREATE VIEW seen AS SELECT * FROM sparse;
        CREATE TABLE keyed (id INT, name TEXT, size REAL, odd, PRIMARY KEY (odd, id)) WITHOUT ROWID;
        INSERT INTO keyed SELECT *, id % 2 FROM sparse;"""
    source = SqliteSource(spark, run_script(tmp_path / "a.db", script), rows_per_task=2)
    sparse_key_df = source.read("sparse")
    composite_key_df = source.read("keyed", sparse_key_df.columns)
    for df in (sparse_key_df, composite_key_df):
        partition_counts_df = (
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        assert sorted(collect_rows(partition_counts_df)) == [(0, 2), (1, 2), (2, 1)]
    assert sparse_key_df.dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("size", "double"),
    ]
    assert_same_rows(source.read("seen"), sparse_key_df)
    assert_same_rows(composite_key_df, sparse_key_df)


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("transaction_time", "'2023-02-30 10:00:00'"),
        ("transaction_time", "'2023-02-03 10:00:00+02:00'"),
        ("transaction_time", "1675418400"),
        ("item_id", "1.5"),
        ("amount", "'ten'"),
    ],
)
def test_read_raises_on_malformed_values(spark, tmp_path, column, value):
    script = f"CREATE TABLE transaction_lines AS SELECT {value} AS {column}"
    source = SqliteSource(spark, run_script(tmp_path / "a.db", script))
    with pytest.raises(PythonException, match=f"{column} holds a malformed value"):
        source.read("transaction_lines", [column]).collect()


def test_invalid_sqlite_source_raises_descriptive_errors(spark, tmp_path):
    with pytest.raises(SourceError, match="disk that is mounted"):
        SqliteSource(spark, "hdfs:///retail/a.db")
    with pytest.raises(SourceError, match="Database file not found"):
        SqliteSource(spark, tmp_path / "a.db")
    source = SqliteSource(
        spark, run_script(tmp_path / "a.db", "CREATE TABLE customers (x)")
    )
    with pytest.raises(SourceError, match="Table model_data not found"):
        source.model_data()
    with pytest.raises(
        MissingColumnsError, match="retailer_id, transaction_id, customer_id"
    ):
        source.links()
    (tmp_path / "b.db").write_text("plain text, not a database")
    with pytest.raises(SourceError, match="Cannot read database"):
        SqliteSource(spark, tmp_path / "b.db").links()


def test_sources_cast_to_declared_schema(spark, tmp_path):
    df = spark.sql(
        "SELECT float('NaN') AS amount, 3 AS num_pur, 1L AS return_fraud, 0 AS other"
    )
    df.write.orc(str(tmp_path / "model_data_new"))
    df.write.mode("overwrite").saveAsTable("model_data_new")
    for source in (
        FolderSource(spark, tmp_path, "orc"),
        CatalogSource(spark, "default"),
    ):
        loaded_df = load_table(source, features=["num_pur", "amount"])
        assert [dtype for _, dtype in loaded_df.dtypes] == ["int", "double", "double"]
        assert collect_rows(loaded_df) == [(1, 3.0, None)]
        with pytest.raises(MissingColumnsError) as exc_info:
            load_table(source, "label", ["amount", "size"])
        assert exc_info.value.missing == ["label", "size"]
        with pytest.raises(SourceError, match="score_log not found"):
            source.read("score_log")


def test_store_rejects_table_without_success_marker(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace("numbers", spark.range(3))
    (tmp_path / "numbers" / "_SUCCESS").unlink()
    with pytest.raises(SourceError, match="not written to its end"):
        store.read("numbers")


def test_scratch_scope_uses_checkpoint_folder_and_removes_only_own_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_path = get_first_input_file(materialize(spark.range(3)))
        assert inner_path.exists()
    assert inner_path.is_relative_to(get_checkpoint_folder(spark).removeprefix("file:"))
    assert not inner_path.exists() and outer_df.count() == 3


def test_cluster_requires_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
