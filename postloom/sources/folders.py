"""Access folders on shared cluster storage through the Hadoop FileSystem API."""

import secrets
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession

_SCOPE_FOLDER = "postloom.scratchFolder"


class Folder:
    """A folder on HDFS, an object store or a local disk, used for small sidecar files stored alongside tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_type(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_type(self._root, name)

    @property
    def uri(self) -> str:
        """The fully qualified URI. The catalog would resolve a relative path against its own directories."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        return self.has(name) and self._files.getFileStatus(self._child(name)).isFile()

    def names(self) -> Iterator[str]:
        """Yield the names of direct children, skipping Spark's hidden entries. A missing folder yields nothing."""
        if self._files.exists(self._root):
            entries = self._files.listStatusIterator(self._root)
            while entries.hasNext():
                name = entries.next().getPath().getName()
                if not name.startswith(("_", ".")):
                    yield name

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_new(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def take(self, source_path: str, name: str) -> None:
        """Move a path created by this run on the same file system into this folder. ``name`` must not exist yet."""
        self.create()
        if self.has(name) or not self._files.rename(
            self._path_type(source_path), self._child(name)
        ):
            raise OSError(f"Cannot move {source_path} to {self.path}/{name}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or folder created by this run."""
        self._files.delete(self._child(name), True)


def isolated_staging_options() -> dict[str, str]:
    """Return write options that give an append its own staging directory.

    By default all appends to a path share one staging directory, so the next job to commit would
    also publish any files left by the completed tasks of a killed job.
    """
    return {"mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))}


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="postloom-", ignore_cleanup_errors=True)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``. Only local sessions may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_root().name


def resolve_output_folder(
    spark: SparkSession, job_name: str, out_dir: str | None = None
) -> str:
    """Return a job's output path: ``out_dir`` if given, otherwise a unique path under the shared root."""
    return out_dir or f"{get_shared_root(spark)}/{job_name}-{uuid.uuid4().hex}"


def create_temporary_folder(spark: SparkSession) -> str:
    """Create a uniquely named folder under the shared root. It is deleted when the application exits."""
    parent = spark.sparkContext.getLocalProperty(_SCOPE_FOLDER) or get_shared_root(
        spark
    )
    folder = Folder(spark, f"{parent}/intermediate-{uuid.uuid4().hex}")
    folder.create()
    folder._files.deleteOnExit(folder._root)
    return folder.path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary folders that this thread created inside the ``with`` block."""
    parent, _, name = create_temporary_folder(spark).rpartition("/")
    outer_scope = spark.sparkContext.getLocalProperty(_SCOPE_FOLDER)
    spark.sparkContext.setLocalProperty(_SCOPE_FOLDER, f"{parent}/{name}")
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_SCOPE_FOLDER, outer_scope)
        Folder(spark, parent).remove(name)
