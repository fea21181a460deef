"""A common interface for reading input tables from any storage backend.

Every source checks for missing columns, casts by name to the declared schema and converts NaN to
null, so operators receive the same rows regardless of the backend.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from os import PathLike
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from returnrisk.errors import SourceError
from returnrisk.schemas import (
    FEATURE_TABLE,
    FEATURES,
    LABEL,
    LINE_KEY,
    TABLE_SCHEMAS,
    quote_columns,
    require_columns,
)
from returnrisk.sources.files import SharedPath


def conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select ``columns`` in order, cast them to their types and replace NaN with null."""
    dtypes = dict(zip(quote_columns(df.columns), (dtype for _, dtype in df.dtypes)))

    def build_select_expr(name: str, dtype: str) -> str:
        expr = name if dtypes.get(name) == dtype else f"CAST({name} AS {dtype})"
        return (
            f"nanvl({expr}, NULL) AS {name}"
            if dtype == "double"
            else f"{expr} AS {name}"
        )

    return df.selectExpr(
        *map(build_select_expr, quote_columns(columns), columns.values())
    )


class Source(ABC):
    """A set of named tables. To add a storage backend, implement ``scan``."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def scan(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the raw table or raise ``SourceError``. Unrequested columns may be pruned."""

    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read ``columns`` (default: all declared columns), cast to their declared types."""
        declared_schema = TABLE_SCHEMAS.get(table, {})
        selected_cols = list(columns or declared_schema) or None
        df = self.scan(table, selected_cols)
        selected_cols = selected_cols or df.columns
        require_columns(df.columns, selected_cols, f"Table {table}")
        dtypes = {**dict(df.dtypes), **declared_schema}
        return conform_to_schema(df, {name: dtypes[name] for name in selected_cols})

    def lines(self, *extra_cols: str) -> DataFrame:
        """Read transaction lines. ``amount`` and ``loaded_at`` are only required if requested."""
        base_cols = [*LINE_KEY, "transaction_time", "orig_transaction_id"]
        return self.read("transaction_lines", [*base_cols, *extra_cols])

    def links(self) -> DataFrame:
        return self.read("customer_links")

    def model_data(self) -> DataFrame:
        return self.read("model_data")

    def feature_rows(self, *extra_cols: str) -> DataFrame:
        """Read return transactions supplied with precomputed features."""
        return self.read("feature_rows", ["row_id", LABEL, *FEATURES, *extra_cols])


class FileVersion(NamedTuple):
    """A file's path, size and modification time, used for change detection."""

    path: str
    length: int
    modified: int


class FolderSource(Source):
    """A directory of Parquet or ORC tables, each stored as ``NAME.<format>`` or ``NAME``."""

    def __init__(
        self, spark: SparkSession, folder: str | PathLike, file_format: str = "parquet"
    ):
        super().__init__(spark)
        self.folder = SharedPath(spark, folder)
        self.file_format = file_format
        if not self.folder.exists():
            raise SourceError(f"Source folder not found: {folder}")

    def locate(self, table: str) -> SharedPath:
        for name in (f"{table}.{self.file_format}", table):
            if (path := self.folder / name).exists():
                return path
        raise SourceError(f"Table {table} not found in {self.folder}")

    def scan(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        return self.spark.read.format(self.file_format).load(str(self.locate(table)))

    def files(self, table: str) -> set[FileVersion]:
        """List the table's data files without reading their rows."""
        paths = [unquote(uri) for uri in self.scan(table).inputFiles()]
        files_df = self.spark.read.format("binaryFile").load(paths)
        versions_df = files_df.selectExpr(
            "path", "length", "unix_micros(modificationTime)"
        )
        return {FileVersion(*row) for row in versions_df.collect()}

    def read_files(
        self, table: str, files: Iterable[FileVersion], columns: Mapping[str, str]
    ) -> DataFrame:
        """Read a subset of the table's ``files``, preserving partition columns."""
        location = self.locate(table)
        reader = self.spark.read.format(self.file_format)
        if location.is_folder():
            reader = reader.option("basePath", str(location))
        return conform_to_schema(
            reader.load(sorted(file.path for file in files)), columns
        )


class CatalogSource(Source):
    """A database in the session's catalog, which may be backed by a JDBC or lakehouse catalog."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark)
        self.database = database
        if not spark.catalog.databaseExists(database):
            raise SourceError(f"Database not found in the catalog: {database}")

    def scan(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        qualified_name = f"{self.database}.{table}"
        if not self.spark.catalog.tableExists(qualified_name):
            raise SourceError(f"Table {table} not found in database {self.database}")
        return self.spark.table(qualified_name)


SourceLike = Source | str | PathLike


def as_source(spark: SparkSession, source: SourceLike) -> Source:
    """Convert ``source`` to a ``Source``, treating a path as a directory of Parquet tables."""
    return source if isinstance(source, Source) else FolderSource(spark, source)


def read_full_table(
    spark: SparkSession, source: SourceLike | None, table: str
) -> DataFrame:
    """Read all columns, declared or not. If ``source`` is None, ``table`` is a Parquet path."""
    if source is not None:
        resolved_source = as_source(spark, source)
        return resolved_source.read(table, resolved_source.scan(table).columns)
    if not SharedPath(spark, table).exists():
        raise SourceError(f"Parquet table not found: {table}")
    df = spark.read.parquet(str(table))
    return conform_to_schema(df, dict(df.dtypes))


def load_table(
    source: Source,
    target: str = LABEL,
    features: Sequence[str] = FEATURES,
    table: str = FEATURE_TABLE,
) -> DataFrame:
    """Load only the label and the selected feature columns, in that order."""
    return source.read(table, [target, *features])
