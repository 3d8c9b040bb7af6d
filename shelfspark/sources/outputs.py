"""Versioned output tables. A rerun adds a version; nothing is overwritten or deleted.

Each version is a plain Parquet directory, `<table>/<number>-<attempt>/`. It is committed once the
empty marker `<table>/_commits/<number>-<attempt>` exists, so readers never see partial writes and
a failed job leaves the previous version in place. A version is a full snapshot of the table unless
it is labelled `ADDITION`, in which case its rows are appended.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfspark.sources.folders import (
    join_path,
    create_marker,
    list_names,
    new_shared_path,
)

log = logging.getLogger(__name__)

COMMITS = "_commits"
ADDITION = "added"


class Version(NamedTuple):
    """A version of a table or model; the optional `label` identifies the run that wrote it."""

    number: int
    path: str
    label: str


class VersionedFolder:
    """Versioned storage for a table or model. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        names = list_names(self.spark, join_path(self.path, COMMITS))
        return list(
            {version.number: version for version in map(self._version, names)}.values()
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return max(self.versions(), default=None)

    def current_paths(self) -> list[str]:
        """Return the paths of the latest full snapshot and any subsequent appends."""
        versions = self.versions()
        snapshot_indices = [
            i for i, version in enumerate(versions) if version.label != ADDITION
        ]
        return [
            version.path for version in versions[max(snapshot_indices, default=0) :]
        ]

    def latest_path(self) -> str:
        """Return the path of the latest committed version, or raise `FileNotFoundError`."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"{self.path} holds no complete version")
        return latest.path

    @contextmanager
    def new_version(self, number: int | None = None, label: str = "") -> Iterator[str]:
        """Yield the directory for a new version, and commit it if the block succeeds."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 1
        name = "-".join(filter(None, [f"{number:08d}", uuid.uuid4().hex[:12], label]))
        yield join_path(self.path, name)
        create_marker(self.spark, join_path(self.path, COMMITS, name))
        log.info("Wrote %s", join_path(self.path, name))

    def publish(
        self,
        df: DataFrame,
        *,
        number: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a DataFrame as a new version and read it back."""
        with self.new_version(number) as version_dir:
            df.write.parquet(version_dir, partitionBy=list(partition_by) or None)
        return (
            self.spark.read.schema(df.schema).parquet(version_dir).select(*df.columns)
        )

    def read(self) -> DataFrame:
        """Read the current state of the table. Requires at least one committed version."""
        return self.spark.read.parquet(*self.current_paths() or [self.latest_path()])

    def read_or_publish(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, or publish the result of `build_fn` if it has no committed version."""
        return self.read() if self.latest() else self.publish(build_fn())

    def _version(self, name: str) -> Version:
        number, _attempt, *label = name.split("-", 2)
        return Version(int(number), join_path(self.path, name), "".join(label))


class OutputFolder:
    """A job's output tables, written to a new shared directory if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path) if path else new_shared_path(spark, "output")

    def __getitem__(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, join_path(self.path, name))
