"""Read SQLite database files on the executors, partitioned by key range.

The files are opened read-only with Python's ``sqlite3``, so they must be on a disk mounted at the
same path on every executor. Ingest them once and work from the stored tables.
"""

import marshal
import sqlite3
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from os import PathLike
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from returnrisk.errors import SourceError
from returnrisk.schemas import TABLE_SCHEMAS, to_ddl, require_columns
from returnrisk.session import ARROW_TYPES
from returnrisk.sources.tables import Source

DATABASE_SUFFIXES = (".db", ".sqlite", ".sqlite3")
ROWS_PER_TASK = 500_000

# Shorter names that databases commonly use for two of the source tables.
TABLE_ALIASES = {"transaction_lines": "transactions", "customer_links": "customers"}

_ROWS_PER_FETCH = 20_000

_Batches = Iterator[pa.RecordBatch]


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _to_spark_type(sqlite_type: str) -> str:
    """Infer a Spark type from SQLite's type naming conventions, for tables with no known schema."""
    if "INT" in sqlite_type.upper():
        return "bigint"
    is_text = any(
        word in sqlite_type.upper() for word in ("CHAR", "CLOB", "TEXT", "DATE", "TIME")
    )
    return "string" if is_text else "double"


def _find_table(
    connection: sqlite3.Connection, table: str
) -> tuple[str, dict[str, str]] | None:
    """Return the table's name in this database and its column types, or None if not found."""
    for name in (table, TABLE_ALIASES.get(table, table)):
        columns = connection.execute(
            "SELECT name, type FROM pragma_table_info(?)", [name]
        )
        if dtypes := {
            column: _to_spark_type(sqlite_type) for column, sqlite_type in columns
        }:
            return name, dtypes
    return None


def to_local_path(location: str | PathLike) -> Path:
    """Resolve a location to a local path; SQLite cannot read from HDFS or an object store."""
    scheme = urlsplit(str(location)).scheme
    if scheme not in ("", "file"):
        raise SourceError(
            f"SQLite files must lie on a disk that is mounted, not at {location}"
        )
    return Path(str(location).removeprefix("file:")).resolve()


def _get_key_columns(connection: sqlite3.Connection, name: str) -> str:
    """Return the table's clustering key as a SQL column list, or an empty string for a view."""
    metadata_query = "SELECT type, wr FROM pragma_table_list(?)"
    table_type, without_row_id = connection.execute(metadata_query, [name]).fetchone()
    if not without_row_id:
        return "_rowid_" if table_type == "table" else ""
    keys = connection.execute(
        "SELECT name FROM pragma_table_info(?) WHERE pk ORDER BY pk", [name]
    )
    return ", ".join(_quote_identifier(key) for (key,) in keys)


def _make_range_finder(rows_per_task: int) -> Callable[[_Batches], _Batches]:
    """Build a task function that splits tables into ranges by row count, even with sparse keys."""

    def iter_range_queries(
        uri: str, table: str, keys: str, select: str
    ) -> Iterator[tuple[str, tuple]]:
        lower_filter, lower = "true", ()
        with closing(sqlite3.connect(uri, uri=True)) as connection:
            while keys:
                boundary_query = f"SELECT {keys} FROM {table} WHERE {lower_filter} ORDER BY {keys} LIMIT 1 OFFSET ?"
                if not (
                    upper := connection.execute(
                        boundary_query, [*lower, rows_per_task - 1]
                    ).fetchone()
                ):
                    break
                placeholders = ", ".join("?" * len(upper))
                yield f"{select} WHERE {lower_filter} AND ({keys}) <= ({placeholders})", lower + upper
                lower_filter, lower = f"({keys}) > ({placeholders})", upper
        yield f"{select} WHERE {lower_filter}", lower

    def find_ranges(batches: _Batches) -> _Batches:
        for batch in batches:
            for table_spec in batch.to_pylist():
                range_specs = [
                    {
                        "uri": table_spec["uri"],
                        "query": query,
                        "bounds": marshal.dumps(bounds),
                    }
                    for query, bounds in iter_range_queries(**table_spec)
                ]
                yield pa.RecordBatch.from_pylist(range_specs)

    return find_ranges


def _distribute_one_per_partition(spark: SparkSession, tasks: pa.Table) -> DataFrame:
    indexed_tasks = tasks.append_column("task", pa.array(range(len(tasks)), pa.int32()))
    return (
        spark.createDataFrame(indexed_tasks)
        .repartitionById(len(tasks), "task")
        .drop("task")
    )


def _make_range_reader(schema: pa.Schema) -> Callable[[_Batches], _Batches]:
    """Build the range reader as a closure, so executors do not need this package installed."""
    fetch_size = _ROWS_PER_FETCH

    def to_arrow_array(values: tuple, field: pa.Field) -> pa.Array:
        try:
            if pa.types.is_timestamp(field.type):
                return pa.array(values, pa.string()).cast(field.type)
            return pa.array(values).cast(field.type)
        except pa.ArrowException as error:
            raise ValueError(
                f"Column {field.name} holds a malformed value: {error}"
            ) from error

    def read_ranges(batches: _Batches) -> _Batches:
        for batch in batches:
            for range_spec in batch.to_pylist():
                with closing(
                    sqlite3.connect(range_spec["uri"], uri=True)
                ) as connection:
                    cursor = connection.execute(
                        range_spec["query"], marshal.loads(range_spec["bounds"])
                    )
                    while rows := cursor.fetchmany(fetch_size):
                        columns = list(map(to_arrow_array, zip(*rows), schema))
                        yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return read_ranges


class SqliteSource(Source):
    """A source backed by a SQLite file, directory or path list. Tables are unioned across files."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | PathLike | Iterable[str | PathLike],
        rows_per_task: int = ROWS_PER_TASK,
    ):
        super().__init__(spark)
        self.rows_per_task = rows_per_task
        self.files: list[Path] = []
        for entry in [location] if isinstance(location, str | PathLike) else location:
            path = to_local_path(entry)
            db_files = [path] if path.is_file() else []
            if path.is_dir():
                db_files = sorted(
                    file for file in path.iterdir() if file.suffix in DATABASE_SUFFIXES
                )
            if not db_files:
                raise SourceError(f"Database file not found: {entry}")
            self.files += db_files

    def scan(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        table_specs: list[dict[str, str]] = []
        dtypes: dict[str, str] = {}
        for file in self.files:
            uri = f"{file.as_uri()}?mode=ro"
            try:
                with closing(sqlite3.connect(uri, uri=True)) as connection:
                    if (table_info := _find_table(connection, table)) is None:
                        continue
                    name, source_schema = table_info
                    keys = _get_key_columns(connection, name)
            except sqlite3.DatabaseError as error:
                raise SourceError(f"Cannot read database {file}: {error}") from error
            columns = columns or list(source_schema)
            require_columns(source_schema, columns, f"Table {name} in {file}")
            merged_schema = source_schema | TABLE_SCHEMAS.get(table, {})
            dtypes = {column: merged_schema[column] for column in columns}
            select = f"SELECT {', '.join(map(_quote_identifier, columns))} FROM {_quote_identifier(name)}"
            table_specs.append(
                {
                    "uri": uri,
                    "table": _quote_identifier(name),
                    "keys": keys,
                    "select": select,
                }
            )
        if not table_specs:
            raise SourceError(
                f"Table {table} not found in {', '.join(map(str, self.files))}"
            )
        schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in dtypes.items()]
        )
        ranges_df = _distribute_one_per_partition(
            self.spark, pa.Table.from_pylist(table_specs)
        ).mapInArrow(
            _make_range_finder(self.rows_per_task),
            "uri string, query string, bounds binary",
        )
        tasks_df = _distribute_one_per_partition(self.spark, ranges_df.toArrow())
        return tasks_df.mapInArrow(_make_range_reader(schema), to_ddl(dtypes))
