"""Path utilities for Hadoop-compatible file systems, and scratch storage for intermediate tables."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import Context, ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

_scoped_scratch_folders: ContextVar[list | None] = ContextVar(
    "scratch folders made in the current scope", default=None
)


def join_path(folder: str, *parts: str) -> str:
    """Append path components to ``folder``, which may be a path or a URI."""
    return posixpath.join(str(folder), *parts)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file rather than a folder."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.isFile(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join_path(folder, "_SUCCESS"))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it doesn't exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def require_no_path_overlap(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise ``ValueError`` if writing to ``output_path`` would overwrite or modify any of the inputs."""

    def to_folder_uri(location: str) -> str:
        file_system, path = _get_filesystem_and_path(spark, location)
        return file_system.makeQualified(path).toString().rstrip("/") + "/"

    output_uri = to_folder_uri(output_path)
    for input_path in input_paths:
        input_uri = to_folder_uri(input_path)
        if input_uri.startswith(output_uri) or output_uri.startswith(input_uri):
            raise ValueError(
                f"The output {output_path} overlaps the input {input_path}"
            )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txrisk-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Make a new, empty folder under ``spark.checkpoint.dir`` that lasts as long as its scope or the application."""
    folder = join_path(_get_checkpoint_dir(spark), f"txrisk-{uuid.uuid4().hex}")
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append((file_system, path))
    return folder


def write_scratch_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file under ``spark.checkpoint.dir`` that lasts as long as the application, and return its URI."""
    file_system, path = _get_filesystem_and_path(
        spark, join_path(Context().run(scratch_folder, spark), name)
    )
    stream = file_system.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()
    return file_system.makeQualified(path).toUri().toString()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within a block or decorated function when it exits.

    Intended for jobs and streaming micro-batches, which write their results elsewhere before the scope exits.
    """
    scoped_folders = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for file_system, path in scoped_folders:
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back, so that it is computed only once.

    Unlike a cache, the copy survives executor loss. Parquet also enables column pruning in later reads
    and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    location = join_path(scratch_folder(spark), "rows")
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialised(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialise its result and delete its intermediate scratch tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(materialise, build(*args, **kwargs))

    return wrapper
