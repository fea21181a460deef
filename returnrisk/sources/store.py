"""Storage for job output tables."""

import hashlib
from collections.abc import Mapping, Sequence
from functools import partial
from os import PathLike
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from returnrisk.errors import SourceError
from returnrisk.schemas import quote_columns
from returnrisk.scratch import scratch_path
from returnrisk.session import run_concurrently
from returnrisk.sources.files import SharedPath
from returnrisk.sources.tables import Source

Destination = str | PathLike | None


def replacing_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a full-overwrite writer that emits ``_SUCCESS``, regardless of session config."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


class Store(Source):
    """Named Parquet tables under one root directory, which defaults to a scratch directory.

    A write overwrites only the named table, so any job can be rerun safely. Reading a partially
    written table raises an error instead of returning incomplete data.
    """

    def __init__(self, spark: SparkSession, root_dir: Destination = None):
        super().__init__(spark)
        self.location = str(root_dir) if root_dir else scratch_path(spark, "store")

    def path(self, table: str) -> SharedPath:
        return SharedPath(self.spark, self.location) / table

    def scan(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        path = self.path(table)
        if not path.is_committed():
            if path.numbers("batch="):
                raise SourceError(
                    f"Table {table} grows by batches; read it with current_rows"
                )
            reason = "was not written to its end" if path.exists() else "not found"
            raise SourceError(
                f"Table {table} {reason} in {self.location}; build it first"
            )
        return self.spark.read.parquet(str(path))

    def is_read_by(self, table: str, rows: DataFrame) -> bool:
        """Return whether ``rows`` reads from the table's files, which an overwrite would delete."""
        table_uri = urlparse(self.path(table).absolute() + "/", allow_fragments=False)
        return any(
            file_uri.netloc == table_uri.netloc
            and unquote(file_uri.path).startswith(table_uri.path)
            for file_uri in map(urlparse, rows.inputFiles())
        )

    def replace(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite ``table`` with ``rows`` and read it back."""
        if partition_by:
            rebalanced_df = rows.hint("rebalance", partition_by)
            writer = replacing_writer(rebalanced_df).partitionBy(partition_by)
        else:
            writer = replacing_writer(rows)
        writer.parquet(str(self.path(table)))
        return self._read_back(table, rows)

    def replace_partition(
        self, table: str, rows: DataFrame, column: str, value: object
    ) -> DataFrame:
        """Overwrite one partition with ``rows``, even if empty, and return the whole table."""
        partition_path = self.path(table) / f"{column}={value}"
        replacing_writer(rows.drop(column)).parquet(str(partition_path))
        return self._read_back(table, rows)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        writes = [partial(self.replace, table, df) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def knows_input(self, job: str) -> bool:
        return self.path(f"inputs/{job}").exists()

    def require_same_input(self, job: str, *input_metadata: object) -> None:
        """Record a resumable job's input fingerprint, raising if it differs from the first run."""
        fingerprint_dir = self.path(f"inputs/{job}")
        digest = hashlib.sha256(repr(input_metadata).encode()).hexdigest()
        if fingerprint_dir.names() not in ([], [digest]):
            raise SourceError(
                f"The input of {job} has changed since it ran in {self.location}. "
                "Use a new destination, or add new rows to the same feed or as a further load"
            )
        (fingerprint_dir / digest).make_folder()

    def _read_back(self, table: str, template_df: DataFrame) -> DataFrame:
        stored_df = self.spark.read.schema(template_df.schema).parquet(
            str(self.path(table))
        )
        return stored_df.select(*quote_columns(template_df.columns))
