"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts lineage, survives the loss of any executor, lets later passes read only the
columns they need, and gives the optimizer true sizes to choose joins by. Everything is kept
below one folder that this process creates, and only that folder is ever removed.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from returnrisk.errors import ConfigurationError
from returnrisk.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="returnrisk-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def _get_application_folder(spark: SparkSession) -> str:
    with _folders_lock:
        checkpoint_folder = get_checkpoint_folder(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_folder)
        if cache_key not in _application_folders:
            folder = (
                SharedPath(spark, checkpoint_folder) / f"returnrisk-{uuid.uuid4().hex}"
            )
            folder.make_folder()
            folder.remove_at_exit()
            _application_folders[cache_key] = str(folder)
        return _application_folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up when the enclosing ``scratch_scope`` or the application exits."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Intended for long-running applications.

    Results must be written elsewhere before the block ends.
    """
    folder = scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        SharedPath(spark, folder).remove()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch Parquet table and return a DataFrame that reads it."""
    return _write_and_reload(rows, scratch_path(rows.sparkSession, "table"))


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write_and_reload(build_df(), path)
