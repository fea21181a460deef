"""Path operations using the Hadoop FileSystem API, supporting any storage Spark can read."""

from os import PathLike

from pyspark.sql import SparkSession

from returnrisk.errors import SourceError

_WILDCARDS = "*?[]{}"


class SharedPath:
    """A file or directory on shared storage (HDFS, an object store or a mounted disk)."""

    def __init__(self, spark: SparkSession, location: str | PathLike):
        if any(character in str(location) for character in _WILDCARDS):
            raise SourceError(
                f"Spark would read {location} as a pattern; avoid {_WILDCARDS}"
            )
        self._spark = spark
        self._location = str(location).rstrip("/") or "/"
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._location)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._location}/{name}")

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def is_folder(self) -> bool:
        return self._storage.getFileStatus(self._path).isDirectory()

    def is_committed(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._storage.listStatus(self._path)
        )

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        suffixes = [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]
        return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._storage.getContentSummary(self._path).getLength()

    def absolute(self) -> str:
        """Return the normalized, fully qualified path."""
        return self._storage.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        self._storage.mkdirs(self._path)

    def rename(self, target: "SharedPath") -> None:
        if not self._storage.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    def remove(self) -> None:
        self._storage.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._storage.deleteOnExit(self._path)
