"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Default Parquet row group size.
_ROW_GROUP_BYTES = 128 * 1024 * 1024
_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def repartition_single_file(rows: DataFrame, path: str) -> DataFrame:
    """Repartition across all cores if the input is a single file too small to have one row group per core.

    Spark cannot split a row group, so expensive transformations would otherwise leave most cores idle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    file_system, hadoop_path = _resolve(rows.sparkSession, path)
    is_small = (
        file_system.isFile(hadoop_path)
        and file_system.getFileStatus(hadoop_path).getLen() < cores * _ROW_GROUP_BYTES
    )
    return rows.repartition(cores) if is_small else rows


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM, since a Py4J call per entry would take far longer than the listing itself.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    joined_paths = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique folder, deleted when the enclosing ``temporary_scope`` (if any) or the application exits."""
    path = f"{parent}/tapeworks_tmp_{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _scoped_folders.get([]).append(path)
    return path


@contextmanager
def temporary_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary folders this thread created in the context. Write any results before exiting."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in created_folders:
            file_system, hadoop_path = _resolve(spark, path)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return False if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.createNewFile(hadoop_path)


def claim_number(spark: SparkSession, folder: str, number: int) -> bool:
    """Claim a number with a marker file and return whether it was free. Markers are nested to keep listings small."""
    return create_marker(
        spark, f"{folder}/{number // 10**9}/{number // 10**6}/{number}"
    )


def get_highest_claimed_number(
    spark: SparkSession, folder: str, levels: int = 3
) -> int:
    """Return the highest number claimed in a folder by ``claim_number``, or 0 if there is none."""
    numbers = sorted(map(int, list_names(spark, folder)), reverse=True)
    candidates = (
        numbers
        if levels == 1
        else (
            get_highest_claimed_number(spark, f"{folder}/{prefix}", levels - 1)
            for prefix in numbers
        )
    )
    return next(filter(None, candidates), 0)


def append_concurrently(rows: DataFrame, folder: str, partition: str) -> None:
    """Append to a partitioned Parquet folder that may have concurrent writers.

    By default, all writers share one staging directory, which the first to commit deletes. A random attempt ID
    gives this write its own staging directory.
    """
    attempt_id = uuid.uuid4().int % 2**31
    options = {
        "mapreduce.job.application.attempt.id": attempt_id,
        "mapreduce.fileoutputcommitter.cleanup.skipped": True,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    file_system, staging_path = _resolve(
        rows.sparkSession, f"{folder}/_temporary/{attempt_id}"
    )
    try:
        rows.write.options(**options).parquet(
            folder, mode="append", partitionBy=partition
        )
    finally:
        file_system.delete(staging_path, True)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    file_system, source = _resolve(spark, old)
    if not file_system.rename(source, _resolve(spark, new)[1]):
        raise OSError(f"cannot rename {old} to {new}")


def append_idempotently(rows: DataFrame, folder: str, label: str) -> None:
    """Append rows to a Parquet folder, using ``label`` as the idempotency key.

    Files are written to a hidden staging directory and then moved into place. If the call is interrupted, a retry
    moves the remaining files.
    """
    spark = rows.sparkSession
    staging_path = f"{folder}/_appends/{label}"
    if not exists(spark, staging_path):
        attempt_path = f"{staging_path}_{uuid.uuid4().hex}"
        rows.write.parquet(attempt_path)
        _rename(spark, attempt_path, staging_path)
    for name in list_names(spark, staging_path):
        if name.endswith(".parquet"):
            _rename(spark, f"{staging_path}/{name}", f"{folder}/{name}")
