"""Directory operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from outskirts.arguments import ArgumentError

_ARGUMENTS_PREFIX = "_arguments."


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as 'file', 'hdfs' or 's3a'."""
        return self._files.getUri().getScheme()

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @property
    def absolute_path(self) -> str:
        """The absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._entry(name))

    def make(self, name: str) -> None:
        """Create an empty subdirectory."""
        self._files.mkdirs(self._entry(name))

    def remove(self, name: str) -> None:
        """Delete an entry recursively."""
        self._files.delete(self._entry(name), True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._path)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, creating the target's parent directories if needed."""
        target = self._entry(new_name)
        if not (
            self._files.mkdirs(target.getParent())
            and self._files.rename(self._entry(name), target)
        ):
            raise OSError(f"could not move {name} to {new_name} in {self.uri}")

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def _entry(self, name: str):
        return self._new_path(self._path, name)


def fingerprint(df: DataFrame) -> str:
    """Return a short, order-independent checksum of a DataFrame's rows."""
    n_rows, digest = df.agg(
        count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38, 0)"))
    ).first()
    return f"{n_rows}-{int(digest or 0) % 2**64:x}"


def pin_arguments(spark: SparkSession, path: str, **arguments: object) -> None:
    """Record the arguments used to build the state at `path`. Raise `ArgumentError` if they differ on resume."""
    folder = Folder(spark, path)
    requested = ",".join(f"{name}={value}" for name, value in sorted(arguments.items()))
    pinned = [
        unquote(name.removeprefix(_ARGUMENTS_PREFIX))
        for name in folder.names()
        if name.startswith(_ARGUMENTS_PREFIX)
    ]
    if not pinned:
        folder.make(_ARGUMENTS_PREFIX + quote(requested, safe="=,"))
    elif pinned != [requested]:
        raise ArgumentError(
            f"{path} holds state for {pinned[0]}, not for {requested}; use a new folder"
        )
