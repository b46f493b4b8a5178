"""Directory utilities for the session's Hadoop file system (HDFS, object store or local disk)."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import SparkSession

from tallymart.errors import MartError, MissingInput

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"
BACKUP_DIR = "_replaced"

_scoped_resources: ContextVar[list | None] = ContextVar("made_in_scope", default=None)
_written_paths: set[str] = set()


class FileInfo(NamedTuple):
    """A file's URI, path relative to the listed directory, size and modification time."""

    uri: str
    name: str
    size: int
    modified: int


def join(folder: str, *names: str) -> str:
    """Join path segments onto a URI or plain path."""
    return posixpath.join(str(folder), *names)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, so that equivalent paths compare equal."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is an existing file rather than a directory."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.isFile(path)


def require_exists(spark: SparkSession, location: str) -> None:
    """Raise ``MissingInput`` if the location does not exist."""
    if not exists(spark, location):
        raise MissingInput(f"{location} does not exist")


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def list_completed_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of non-hidden subdirectories that contain a ``_SUCCESS`` marker."""
    fs, pattern = _get_filesystem_and_path(
        spark, join(folder, "[^_.]*", SUCCESS_MARKER)
    )
    return [marker.getPath().getParent().getName() for marker in fs.globStatus(pattern)]


def list_files_recursive(spark: SparkSession, location: str) -> list[FileInfo]:
    """List all files at or under a location, including hidden and empty files."""
    fs, path = _get_filesystem_and_path(spark, location)
    statuses = fs.listFiles(path, True)
    root = qualify_path(spark, location)
    files = []
    while statuses.hasNext():
        status = statuses.next()
        path = status.getPath()
        name = path.toString().removeprefix(root).lstrip("/") or path.getName()
        files.append(
            FileInfo(
                path.toUri().toString(),
                name,
                status.getLen(),
                status.getModificationTime(),
            )
        )
    return files


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a directory."""
    fs, path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


@contextmanager
def drafting(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a path in a hidden staging directory next to the location, and delete that directory on exit."""
    staging_dir = join(
        posixpath.dirname(qualify_path(spark, location)), f"_draft-{uuid.uuid4().hex}"
    )
    try:
        yield join(staging_dir, "new")
    finally:
        _delete(spark, staging_dir)


@contextmanager
def replacing(
    spark: SparkSession, location: str, keep: Iterable[str] = ()
) -> Iterator[str]:
    """Yield a hidden staging directory that replaces the location only if the block succeeds.

    Existing data is backed up to a sibling ``_replaced`` directory, never deleted. Files in ``keep`` are carried over.
    """
    backup_dir = _make_backup_path(spark, location)
    with drafting(spark, location) as staging_dir:
        yield staging_dir
        _swap_with_rollback(spark, staging_dir, location, backup_dir)
    _written_paths.add(location)
    for file in keep:
        _move(spark, join(backup_dir, file), join(location, file))


def replace_subpaths(
    spark: SparkSession, location: str, draft: str, parts: Iterable[str]
) -> None:
    """Replace subpaths one at a time with their staged versions in ``draft``, removing those with no staged version.

    Existing data is backed up to a sibling ``_replaced`` directory, never deleted.
    """
    backup_dir = _make_backup_path(spark, location)
    for subpath in sorted(set(parts)):
        if exists(spark, join(draft, subpath)):
            _swap_with_rollback(
                spark,
                join(draft, subpath),
                join(location, subpath),
                join(backup_dir, subpath),
            )
        elif exists(spark, join(location, subpath)):
            _move(spark, join(location, subpath), join(backup_dir, subpath))


def delete_run_output(spark: SparkSession, location: str) -> None:
    """Delete a directory only if this run wrote it through :func:`replacing`."""
    if location in _written_paths:
        _written_paths.remove(location)
        _delete(spark, location)


def scratch(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory under the shared ``spark.checkpoint.dir``.

    It is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is no scope.
    """
    scratch_dir = join(_checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")
    fs, path = _get_filesystem_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    resources = _scoped_resources.get()
    if resources is None:
        fs.deleteOnExit(path)
    else:
        resources.append((fs, path))
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in this scope on exit. Also works as a decorator.

    Use it around code that writes its results elsewhere, not code that returns a lazy DataFrame.
    """
    resources = []
    token = _scoped_resources.set(resources)
    try:
        yield
    finally:
        _scoped_resources.reset(token)
        for fs, path in resources:
            fs.delete(path, True)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise MartError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymart-"))
    return sc.getCheckpointDir()


def _make_backup_path(spark: SparkSession, location: str) -> str:
    parent, name = posixpath.split(qualify_path(spark, location))
    return join(
        parent,
        BACKUP_DIR,
        f"{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}",
    )


def _swap_with_rollback(
    spark: SparkSession, draft: str, location: str, previous: str
) -> None:
    """Back up existing data to ``previous`` and move the staged data into place, rolling back on failure."""
    if exists(spark, location):
        _move(spark, location, previous)
    try:
        _move(spark, draft, location)
    except BaseException:
        if exists(spark, previous) and not exists(spark, location):
            _move(spark, previous, location)
        raise


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], path):
        raise MartError(f"{source} could not be moved to {target}")


def _delete(spark: SparkSession, location: str) -> None:
    fs, path = _get_filesystem_and_path(spark, location)
    fs.delete(path, True)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
