"""Result tables with idempotent writes, so rerunning a job neither loses nor duplicates rows.

`publish` writes the result of a batch job as a plain Parquet table. Jobs that write incrementally, per batch or
per load, use a `ResultTable`: each write is a `write=` partition, committed once Spark adds its `_SUCCESS` marker.
A write whose name is already committed is skipped, so retries are safe. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from outskirts.arguments import ArgumentError, validate_path
from outskirts.sources.files import Folder

_NAME = r"[A-Za-z0-9_-]+"
_SUBFOLDER = re.compile(
    rf"write=(?P<number>\d+)\.(?P<kind>whole|part)\.(?P<name>{_NAME})\.[0-9a-f]+"
)

# Archive subdirectory for previous versions. Its presence also marks a directory as a published table.
_SUPERSEDED = "_superseded"

# Compact a keyed table after this many upserts to bound the cost of reading it.
MAX_UPSERTS = 16


class Commit(NamedTuple):
    """A committed write. A full snapshot (`is_whole`) supersedes all earlier commits."""

    number: int
    is_whole: bool
    name: str
    subfolder: str


class ResultTable:
    """A table supporting overwrite and append. An instance sees its own commits and those made before it was opened.

    With `prune`, it deletes its own commits once they have been superseded twice. Their names are then no longer
    tracked for deduplication, which is safe for streaming, where only the last batch can be replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *,
        prune: bool = False,
    ) -> None:
        validate_path("path", path)
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._prune = prune
        self._folder = Folder(spark, path)
        self._own_writes: list[Commit] = []
        self.writes = [
            Commit(
                int(match["number"]),
                match["kind"] == "whole",
                match["name"],
                match.string,
            )
            for match in map(_SUBFOLDER.fullmatch, self._folder.names())
            if match and self._folder.has(f"{match.string}/_SUCCESS")
        ]

    @property
    def next_number(self) -> int:
        """The sequence number of the next commit."""
        return self.writes[-1].number + 1 if self.writes else 0

    def has(self, name: str) -> bool:
        """Return whether a write with this name has been committed."""
        return any(commit.name == name for commit in self.writes)

    def current_writes(self) -> list[Commit]:
        """Return the commits that make up the current table state."""
        start = max(
            (index for index, commit in enumerate(self.writes) if commit.is_whole),
            default=0,
        )
        return self.writes[start:]

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._load(self.current_writes())

    def written_as(self, name: str) -> DataFrame:
        """Read the rows of the named commit."""
        return self._load([commit for commit in self.writes if commit.name == name])

    def read_stream(self, **options: object) -> DataFrame:
        """Read the current rows as a file stream. A restarted query reads only newer commits."""
        stream = (
            self.spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(f"{self.path}/*")
        )
        for stale_entry in set(self._folder.names()) - {
            commit.subfolder for commit in self.current_writes()
        }:
            stream = stream.filter(
                ~col("_metadata.file_path").contains(f"/{stale_entry}/")
            )
        return stream

    def replace(self, df: DataFrame, name: str | None = None) -> None:
        """Atomically overwrite the table with `df`."""
        if self.has(name):
            return
        retained_commits = self.current_writes()
        self._write(self._writer(df), name, is_whole=True)
        while self._prune and self._own_writes[0] not in (
            *retained_commits,
            self.writes[-1],
        ):
            expired_commit = self._own_writes.pop(0)
            self.writes.remove(expired_commit)
            self._folder.remove(expired_commit.subfolder)

    def append(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        **options: object,
    ) -> None:
        """Append `df`, passing `options` to the Parquet writer."""
        if not self.has(name):
            self._write(
                self._writer(df).partitionBy(*partition_by).options(**options),
                name,
                is_whole=False,
            )

    def _load(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return empty_dataframe(self.spark, self.schema)
        paths = [f"{self.path}/{commit.subfolder}" for commit in commits]
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        return typed_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )

    def _write(
        self, writer: DataFrameWriter, name: str | None, *, is_whole: bool
    ) -> None:
        attempt_id = uuid.uuid4().hex
        name = f"run-{attempt_id[:8]}" if name is None else name
        if not re.fullmatch(_NAME, name):
            raise ArgumentError(
                f"a name may hold only ASCII letters, digits, '_' and '-', not {name!r}"
            )
        subfolder = f"write={self.next_number:010d}.{'whole' if is_whole else 'part'}.{name}.{attempt_id}"
        writer.parquet(f"{self.path}/{subfolder}")
        commit = Commit(self.next_number, is_whole, name, subfolder)
        self.writes.append(commit)
        self._own_writes.append(commit)


class KeyedTable:
    """A merge-on-read table. Upserts write only the changed rows, and reads return the latest row per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        *,
        prune: bool = False,
    ) -> None:
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self._log = ResultTable(
            spark, path, f"{schema}, is_deleted boolean, version bigint", prune=prune
        )

    @property
    def latest_name(self) -> str | None:
        """The name of the latest upsert, if any."""
        return next(
            (
                commit.name
                for commit in reversed(self._log.writes)
                if not commit.is_whole
            ),
            None,
        )

    def has(self, name: str) -> bool:
        """Return whether an upsert with this name has been committed."""
        return self._log.has(name)

    def read(self) -> DataFrame:
        """Read the latest row per key, excluding deleted keys."""
        df = self._log.read()
        if len(self._log.current_writes()) > 1:
            value_columns = [
                column
                for column in (*self.columns, "is_deleted")
                if column not in self.keys
            ]
            df = df.groupBy(*self.keys).agg(
                *(max_by(column, "version").alias(column) for column in value_columns)
            )
        return df.filter(~col("is_deleted")).select(*self.columns)

    def upsert(self, df: DataFrame, name: str, delete: Column | None = None) -> None:
        """Upsert `df`, which must have unique keys. Rows matching the `delete` condition are deleted instead."""
        if self.has(name):
            return
        if len(self._log.current_writes()) > MAX_UPSERTS:
            self._log.replace(self._versioned(self.read(), None))
        self._log.append(self._versioned(df, delete), name)

    def changes(self, name: str) -> DataFrame:
        """Read the rows of the named upsert, including the `is_deleted` flag."""
        return self._log.written_as(name).drop("version")

    def _versioned(self, df: DataFrame, delete: Column | None) -> DataFrame:
        is_deleted = lit(False) if delete is None else delete
        return df.withColumns(
            {"is_deleted": is_deleted, "version": lit(self._log.next_number)}
        )


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as the Parquet table at `path`, and read it back.

    No data is deleted. A previously published table is archived under `_superseded`, which Spark ignores, and a
    directory with any other content is rejected. The previous table stays in place until the new one is fully
    written, so a failed job leaves it readable, and `df` may be derived from it.
    """
    validate_path("path", path)
    folder = Folder(df.sparkSession, path)
    old_entries = [name for name in folder.names() if name != _SUPERSEDED]
    if old_entries and not folder.has(_SUPERSEDED):
        raise ArgumentError(
            f"{path} holds files that were not published by this library; use a new folder"
        )
    folder.make(_SUPERSEDED)
    archive_dir = (
        f"{_SUPERSEDED}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    staging_dir = f"{archive_dir}.next"
    df.write.parquet(
        f"{path}/{staging_dir}" if old_entries else path,
        mode="append",
        partitionBy=list(partition_by),
    )
    if old_entries:
        for name in old_entries:
            folder.move(name, f"{archive_dir}/{name}")
        for name in Folder(df.sparkSession, f"{path}/{staging_dir}").names():
            folder.move(f"{staging_dir}/{name}", name)
        folder.remove(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and can eliminate from joins and unions."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )
