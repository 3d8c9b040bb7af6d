"""Helpers for Hadoop-compatible file systems, and scratch storage that survives executor loss."""

from __future__ import annotations

import hashlib
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from shelfspark.settings import preferring

EAGER_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_in_scope: ContextVar[list[str] | None] = ContextVar(
    "scratch_in_scope", default=None
)
_scope_exit_stack: ContextVar[ExitStack | None] = ContextVar(
    "scope_exits", default=None
)


def join_path(base_dir: str, *parts: str) -> str:
    """Join path components onto a base directory."""
    return posixpath.join(str(base_dir), *parts)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_path_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate in the JVM: one Py4J call per entry would slow a stream as batches accumulate.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(map(posixpath.basename, listing.splitlines()))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. This is atomic even on object stores."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def fingerprint(spark: SparkSession, paths: Iterable[str], *settings: object) -> str:
    """Hash input file metadata and settings so that only identical runs reuse completed stages."""
    hash_inputs = list(settings)
    for path in paths:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        summary = fs.getContentSummary(hadoop_path)
        mtime = fs.getFileStatus(hadoop_path).getModificationTime()
        hash_inputs.append(
            (hadoop_path.toString(), summary.getLength(), summary.getFileCount(), mtime)
        )
    return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()[:16]


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder that `spark.checkpoint.dir` names; only local mode may do without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfspark-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return join_path(
        get_shared_root(spark), "shelfspark", f"{prefix}-{uuid.uuid4().hex}"
    )


def _store(
    frame: DataFrame,
    spark: SparkSession,
    made: list[str] | None,
    partition_by: str | None = None,
    compact: bool = False,
) -> DataFrame:
    scratch_dir = new_shared_path(spark, "scratch")
    if made is not None:
        made.append(scratch_dir)
    frame.write.parquet(
        scratch_dir, partitionBy=partition_by, compression="zstd" if compact else None
    )
    return spark.read.schema(frame.schema).parquet(scratch_dir)


def _remove_scratch_folders(
    spark: SparkSession, made: list[str], keep: int = 0
) -> None:
    """Delete the scratch directories recorded by `_store`, oldest first, until `keep` remain."""
    while len(made) > keep:
        fs, hadoop_path = _get_fs_and_path(spark, made.pop(0))
        fs.delete(hadoop_path, True)


def materialise(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, using `spark` if provided.

    This truncates the lineage. The result survives executor loss and has a known size.
    """
    return _store(frame, spark or frame.sparkSession, _scratch_in_scope.get())


def scoped_broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value and unpersist it when the enclosing `scratch_scope`, if any, exits."""
    broadcast_var = spark.sparkContext.broadcast(value)
    if exit_stack := _scope_exit_stack.get():
        exit_stack.callback(broadcast_var.unpersist)
    return broadcast_var


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, release resources created in the scope by `materialise` and `scoped_broadcast`."""
    scratch_dirs: list[str] = []
    with ExitStack() as exit_stack:
        exit_stack.callback(_remove_scratch_folders, spark, scratch_dirs)
        exit_stack.callback(
            _scratch_in_scope.reset, _scratch_in_scope.set(scratch_dirs)
        )
        exit_stack.callback(_scope_exit_stack.reset, _scope_exit_stack.set(exit_stack))
        yield


@contextmanager
def job_stage(spark: SparkSession) -> Iterator[None]:
    """Open a `scratch_scope` with eager shuffle file cleanup enabled by default."""
    with scratch_scope(spark), preferring(spark, EAGER_SHUFFLE_CLEANUP):
        yield


def materialise_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of `build_fn` and delete its intermediate scratch tables.

    Eager shuffle cleanup is enabled by default so that shuffle files do not accumulate.
    """
    outer_scratch_dirs = _scratch_in_scope.get()
    with job_stage(spark):
        return _store(build_fn(), spark, outer_scratch_dirs)


@contextmanager
def rolling_scratch(
    spark: SparkSession, partition_by: str | None = None, *, compact: bool = False
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a checkpoint function for iterative jobs that retains only the latest scratch table.

    Eager shuffle cleanup is enabled by default so that shuffle files do not accumulate.
    """
    scratch_dirs: list[str] = []

    def checkpoint(frame: DataFrame) -> DataFrame:
        with preferring(spark, EAGER_SHUFFLE_CLEANUP):
            checkpointed_df = _store(frame, spark, scratch_dirs, partition_by, compact)
        _remove_scratch_folders(spark, scratch_dirs, keep=1)
        return checkpointed_df

    try:
        yield checkpoint
    finally:
        _remove_scratch_folders(spark, scratch_dirs)


@contextmanager
def stored(
    frame: DataFrame, partition_by: str | None = None, *, compact: bool = False
) -> Iterator[DataFrame]:
    """Materialise a DataFrame, optionally partitioned by `partition_by`, and delete it on exit.

    Args:
        compact: Use zstd compression, which helps for IDs and ratings but not for learned vectors.
    """
    with rolling_scratch(
        frame.sparkSession, partition_by, compact=compact
    ) as checkpoint:
        yield checkpoint(frame)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to memory and disk until exit; lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
