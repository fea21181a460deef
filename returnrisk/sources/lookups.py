"""Lookup tables for feed jobs, such as customer links and labels.

Querying the source directly would require a full scan for every batch, however small. Instead, the
job caches the columns it needs on disk, sorted by key bucket, and each batch reads only the pages
for its buckets. The cache is refreshed once in each run that uses it.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from returnrisk.session import create_local_df
from returnrisk.sources.batches import BatchTable
from returnrisk.sources.store import Store
from returnrisk.sources.tables import FileVersion, FolderSource, Source

_MANIFEST_SCHEMA = {
    "path": "string",
    "length": "bigint",
    "modified": "bigint",
    "part": "bigint",
}


class LookupTable:
    """A cache of a source table's ``columns`` in ``cache_dir``, queried by ``lookup_keys``.

    New source files are loaded incrementally. If a file was modified or deleted, the cache is
    rebuilt. Only a ``FolderSource`` supports change detection; others are reloaded on each run.
    """

    def __init__(
        self,
        store: Store,
        cache_dir: str,
        source: Source,
        table: str,
        columns: Sequence[str],
        lookup_keys: Sequence[str],
    ):
        self.store = store
        self.source = source
        self.table = table
        self._rows = source.read(table, columns)
        self._parts = BatchTable(
            store, f"{cache_dir}/rows", dict(self._rows.dtypes), lookup_keys
        )
        self._manifest = f"{cache_dir}/files"

    def _copied_files(self) -> dict[FileVersion, int]:
        """Read the manifest, which maps each source file to the cache part that contains it."""
        if not self.store.path(self._manifest).is_committed():
            return {}
        manifest_rows = self.store.scan(self._manifest).collect()
        return {FileVersion(*file): part_id for *file, part_id in manifest_rows}

    def _record(self, cached_files: dict[FileVersion, int]) -> None:
        entries = [(*file, part_id) for file, part_id in cached_files.items()]
        manifest_df = create_local_df(self.store.spark, entries, _MANIFEST_SCHEMA)
        self.store.replace(self._manifest, manifest_df.coalesce(1))

    @cached_property
    def _part_count(self) -> int:
        """Refresh the cache and return its number of parts.

        The manifest lists only committed parts, so an interrupted refresh is safe to retry.
        """
        cached_files = self._copied_files()
        files = (
            self.source.files(self.table)
            if isinstance(self.source, FolderSource)
            else set()
        )
        if not cached_files.keys() <= files:
            self._record(cached_files := {})
        if not files:
            self._parts.write(0, self._rows)
            return 1
        part_id = max(cached_files.values(), default=-1) + 1
        if not (new_files := files - cached_files.keys()):
            return part_id
        self._parts.write(
            part_id, self.source.read_files(self.table, new_files, self._parts.columns)
        )
        self._record(cached_files | dict.fromkeys(new_files, part_id))
        return part_id + 1

    def find(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys`` on the lookup key columns."""
        return self._parts.find(self._part_count, keys)
