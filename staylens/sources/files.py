"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_scratch_owner: ContextVar[ExitStack | None] = ContextVar("scratch_owner", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory that is shared by all executors and survives executor loss.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local mode, where all
    executors run on this machine, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="staylens-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/staylens/{purpose}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a directory for intermediate results.

    It is deleted when the enclosing ``temporary_scratch`` exits, or otherwise on application exit.
    """
    scratch_dir = new_shared_path(spark, "scratch")
    fs, path = _get_filesystem_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    if cleanup_stack := _scratch_owner.get():
        cleanup_stack.callback(fs.delete, path, True)
    else:
        fs.deleteOnExit(path)
    return scratch_dir


@contextmanager
def temporary_scratch() -> Iterator[ExitStack]:
    """Delete scratch directories created in the block on exit; save any needed results first.

    To defer cleanup, call ``pop_all`` on the yielded stack and close the returned stack later.
    """
    with ExitStack() as cleanup_stack, ExitStack() as reset_stack:
        reset_stack.callback(_scratch_owner.reset, _scratch_owner.set(cleanup_stack))
        yield cleanup_stack


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a new file, creating parent directories as needed. Fails if the file exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
