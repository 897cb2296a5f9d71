"""Scale scan and shuffle partition counts with the size of the input files."""

import math
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Sorting narrow rows takes about 20x their Parquet size in memory.
_FILE_BYTES_PER_SORT = 8 * 1024 * 1024
# Limits scheduler overhead. Only the session's own configuration can exceed this cap.
_MAX_PARTITIONS = 100_000

_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": _FILE_BYTES_PER_SORT,
    # Keep Spark's default ratio to the split size, so each task still reads the same number of small files.
    "spark.sql.files.openCostInBytes": _FILE_BYTES_PER_SORT // 32,
    # Shuffle data is about 2x its Parquet size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * _FILE_BYTES_PER_SORT,
}
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@dataclass
class _SavedSettings:
    values: dict[str, str | None]
    open_blocks: int = 0


_saved_by_session: dict[object, _SavedSettings] = {}
_settings_lock = threading.Lock()


def estimate_sort_partitions(rows: DataFrame) -> int | None:
    """Estimate the number of partitions needed to sort ``rows`` from file sizes, without running a job.

    Return None if the input is small enough to let Spark choose and coalesce partitions as usual.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_partitions = (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        / _FILE_BYTES_PER_SORT
    )
    if required_partitions <= min(cores, configured):
        return None
    return min(
        math.ceil(required_partitions / cores) * cores, max(configured, _MAX_PARTITIONS)
    )


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Cap task size while writing ``rows``, so that larger inputs produce more tasks rather than larger ones.

    Spark sizes tasks by compressed bytes, so by default one task may sort or buffer ten million narrow rows. These
    limits cannot be set per write, so the session config is overridden until the context exits. This also affects
    other jobs planned in the session meanwhile. Stricter existing limits are preserved. Row groups are never split.
    """
    conf = rows.sparkSession.conf
    num_partitions = min(
        math.ceil(_file_bytes(rows) / _FILE_BYTES_PER_SORT), _MAX_PARTITIONS
    )
    with _restoring_settings(rows.sparkSession):
        with _settings_lock:
            for name, limit in _TASK_BYTES.items():
                if limit < _parse_bytes(conf.get(name)):
                    conf.set(name, limit)
            if num_partitions > int(
                conf.get(_INITIAL_PARTITIONS, None)
                or conf.get("spark.sql.shuffle.partitions")
            ):
                conf.set(_INITIAL_PARTITIONS, num_partitions)
        yield


@contextmanager
def _restoring_settings(spark: SparkSession) -> Iterator[None]:
    """Restore the session's task sizing config when the last overlapping context exits."""
    with _settings_lock:
        current = {
            name: spark.conf.get(name, None)
            for name in (*_TASK_BYTES, _INITIAL_PARTITIONS)
        }
        saved = _saved_by_session.setdefault(
            spark._jsparkSession, _SavedSettings(current)
        )
        saved.open_blocks += 1
    try:
        yield
    finally:
        with _settings_lock:
            saved.open_blocks -= 1
            if not saved.open_blocks:
                del _saved_by_session[spark._jsparkSession]
                for name, value in saved.values.items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def _file_bytes(rows: DataFrame) -> int:
    """Sum the known source file sizes. The estimate for the whole plan would multiply the sizes of join inputs."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    sizes = (
        source.stats().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    default_size = _parse_bytes(
        rows.sparkSession.conf.get("spark.sql.defaultSizeInBytes")
    )
    return sum(size for size in sizes if size < default_size)


def _parse_bytes(setting: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
