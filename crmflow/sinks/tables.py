"""Versioned output tables with atomic writes.

Spark's overwrite mode deletes the old files first, so a failed job loses the table, and a job
cannot overwrite its own input. Here every write goes to a new numbered directory and is published
by an empty commit marker file with the same name::

    deals_staging/v000001-append/part-....parquet
    deals_staging/v000002-append-2024-08/part-....parquet
    deals_staging/_published/v000001-append

Readers see the latest published ``replace`` and all later versions. In a keyed table, those are
``update`` versions, whose rows replace all earlier rows with the same keys. A version such as
``v000040-update.12`` holds the compacted contents of all versions from 12 onward.

A table supports only one writer at a time. Nothing is deleted; ``superseded`` lists the directories
that a retention policy may remove.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crmflow import files
from crmflow.operators.records import union_by_name
from crmflow.operators.versions import overlay_layers
from crmflow.sinks.formats import PARQUET, FileFormat

# Compact the newer versions once this many are active, to avoid accumulating small files.
FOLD_AFTER = 32

_MARKER_DIR = "_published"
_KEY_MARKER_PREFIX = "key-"
_VERSION_NAME_PATTERN = re.compile(
    r"v(\d+)-(append|replace|update)(?:\.(\d+))?(?:-(.+))?"
)


class _Version(NamedTuple):
    number: int
    kind: str
    hides_from: int
    tag: str | None
    name: str


class VersionedTable:
    """A table stored as a directory of published versions.

    Writes with a ``tag`` are idempotent: they are skipped if the tag is already published, so loads
    can be restarted and micro-batches replayed safely. Streaming jobs set ``streamed``, which caches
    the commit markers to avoid repeated listings and enables compaction of appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = PARQUET,
        streamed: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self._format = file_format
        self._streamed = streamed
        self._known_markers: list[str] | None = None

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Atomically append ``df``, creating the table if needed, and read back the written rows."""
        if (
            self._streamed
            and not self.has(tag)
            and (to_compact := self._due_for_folding())
        ):
            compacted_df = union_by_name(
                self._load([self._folder(version)]) for version in to_compact
            )
            self._publish(
                f"append.{to_compact[0].number}", compacted_df.hint("rebalance")
            )
        return self._publish("append", df, tag)

    def replace(
        self, df: DataFrame, tag: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table and read it back. ``df`` may be derived from the table itself."""
        return self._publish("replace", df, tag, partition_by)

    def replace_together(self, members: Mapping[str, DataFrame]) -> None:
        """Atomically overwrite a set of named tables, so readers see a consistent snapshot."""
        with self._publishing("replace", None) as version_dir:
            for name, df in members.items():
                self._write(df, f"{version_dir}/{name}")

    def read(
        self,
        schema: StructType | None = None,
        before: str | None = None,
        member: str = "",
    ) -> DataFrame:
        """Read the table, optionally as it was ``before`` the given tag was published.

        If ``schema`` is given, a table that does not exist yet reads as empty.
        """
        paths = [f"{version_dir}/{member}" for version_dir in self.folders(before)]
        if not paths and schema is None:
            raise FileNotFoundError(f"No table is published at {self.path}")
        if paths and (key := self._declared_key()):
            return overlay_layers(
                [self._load([path], schema, nested=True) for path in paths], key
            )
        return self._load(paths, schema)

    def exists(self, before: str | None = None) -> bool:
        """Return whether any version was published, optionally ``before`` the given tag."""
        return bool(self._current(before))

    def was_replaced(self) -> bool:
        """Return whether the table has ever been overwritten."""
        return any(version.kind == "replace" for version in self._published())

    def has(self, tag: str | None) -> bool:
        """Return whether a write with this tag was published."""
        return self._folder_of(tag) is not None

    def folders(self, before: str | None = None) -> list[str]:
        """Return the active version directories, optionally as they were ``before`` the given tag."""
        return [self._folder(version) for version in self._current(before)]

    def superseded(self) -> list[str]:
        """Return the directories of superseded versions and failed writes before the latest commit."""
        latest_number = max(
            (version.number for version in self._published()), default=0
        )
        all_versions = _parse_versions(files.list_names(self.spark, self.path))
        older_dirs = [
            self._folder(version)
            for version in all_versions
            if version.number < latest_number
        ]
        active_dirs = set(self.folders())
        return [
            version_dir for version_dir in older_dirs if version_dir not in active_dirs
        ]

    def has_other_entries(self) -> bool:
        """Return whether the directory contains entries that are not part of the table."""
        names = files.list_names(self.spark, self.path)
        return any(
            name != _MARKER_DIR and not _VERSION_NAME_PATTERN.fullmatch(name)
            for name in names
        )

    def _publish(
        self,
        kind: str,
        df: DataFrame,
        tag: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        version_dir = self._folder_of(tag)
        if version_dir is None:
            with self._publishing(kind, tag) as version_dir:
                self._write(df, version_dir, partition_by)
        return self._load([version_dir], df.schema)

    @contextmanager
    def _publishing(self, kind: str, tag: str | None) -> Iterator[str]:
        if tag is not None and not re.fullmatch(r"[\w.-]+", tag):
            raise ValueError(
                f"A tag holds only letters, digits, '_', '.' and '-': {tag!r}"
            )
        # A failed write leaves an uncommitted directory, so restore the marker cache only on success.
        existing_names = self._known_markers or files.list_names(self.spark, self.path)
        markers, self._known_markers = self._markers() if self._streamed else None, None
        next_number = 1 + max(
            (version.number for version in _parse_versions(existing_names)), default=0
        )
        name = f"v{next_number:06d}-{kind}" + (f"-{tag}" if tag else "")
        yield f"{self.path}/{name}"
        files.create_marker(self.spark, f"{self.path}/{_MARKER_DIR}/{name}")
        if markers is not None:
            self._known_markers = [*markers, name]

    def _write(
        self, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        writer = df.write.format(self._format.name).options(
            **self._format.write_options
        )
        writer.save(path, mode="errorifexists", partitionBy=list(partition_by) or None)

    def _load(
        self, paths: list[str], schema: StructType | None = None, nested: bool = False
    ) -> DataFrame:
        reader = self.spark.read.options(
            **self._format.read_options, recursiveFileLookup=nested
        )
        return reader.load(paths, self._format.name, schema)

    def _due_for_folding(self) -> list[_Version]:
        """Return the versions to compact, or an empty list if fewer than ``FOLD_AFTER`` are active.

        Selects the newer half, then adds older versions until one is much larger than the selection.
        This limits write amplification: an older version is rewritten only if it grows by at least 50%.
        """
        versions = self._current()
        if len(versions) < FOLD_AFTER:
            return []
        sizes = [files.size(self.spark, self._folder(version)) for version in versions]
        start = min(len(versions) // 2, len(versions) - 2)
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return versions[start:]

    def _declare_key(self, key: Sequence[str]) -> None:
        if not self._declared_key():
            files.create_marker(
                self.spark,
                f"{self.path}/{_MARKER_DIR}/{_KEY_MARKER_PREFIX}{'-'.join(key)}",
            )
            self._known_markers = None

    def _declared_key(self) -> list[str]:
        key_markers = [
            name for name in self._markers() if name.startswith(_KEY_MARKER_PREFIX)
        ]
        return key_markers[0].split("-")[1:] if key_markers else []

    def _current(self, before: str | None = None) -> list[_Version]:
        active_versions: list[_Version] = []
        for version in self._published():
            if before is not None and version.tag == before:
                break
            while active_versions and active_versions[-1].number >= version.hides_from:
                active_versions.pop()
            active_versions.append(version)
        return active_versions

    def _folder(self, version: _Version) -> str:
        return f"{self.path}/{version.name}"

    def _folder_of(self, tag: str | None) -> str | None:
        tagged_versions = (
            [version for version in self._published() if version.tag == tag]
            if tag
            else []
        )
        return self._folder(tagged_versions[0]) if tagged_versions else None

    def _published(self) -> list[_Version]:
        return _parse_versions(self._markers())

    def _markers(self) -> list[str]:
        return self._known_markers or files.list_names(
            self.spark, f"{self.path}/{_MARKER_DIR}"
        )


def publish(
    df: DataFrame,
    path: str,
    file_format: FileFormat = PARQUET,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at ``path`` and return its rows as read back from the files."""
    return VersionedTable(df.sparkSession, path, file_format).replace(
        df, partition_by=partition_by
    )


def _parse_versions(names: Sequence[str]) -> list[_Version]:
    return sorted(
        _Version(
            int(m[1]), m[2], 0 if m[2] == "replace" else int(m[3] or m[1]), m[4], m[0]
        )
        for m in map(_VERSION_NAME_PATTERN.fullmatch, names)
        if m
    )
