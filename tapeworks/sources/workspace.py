"""Scratch space on the cluster's shared storage for intermediate results and one-off runs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tapeworks.sources import files
from tapeworks.sources.keyed_table import TableRef

Materializer = Callable[[DataFrame], DataFrame]

_ROWS_PER_FILE = 10_000
# An extra shuffle is only worthwhile if it eliminates most of the output files.
_COALESCE_THRESHOLD = 4


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapeworks-"))
    return sc.getCheckpointDir()


class Workspace:
    """A directory and namespace unique to one run."""

    def __init__(self, spark: SparkSession):
        self.namespace = f"tapeworks_{uuid.uuid4().hex}"
        self.root = f"{get_checkpoint_dir(spark)}/{self.namespace}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> TableRef:
        return TableRef(
            self.path(name), self.namespace, name, namespace_location=self.root
        )


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. ``path`` must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so that it can be reused and survives executor loss.

    Unlike a checkpoint, the result supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    return save(
        rows, f"{files.create_temporary_folder(spark, get_checkpoint_dir(spark))}/rows"
    )


def make_narrow_materializer(spark: SparkSession, expected_rows: int) -> Materializer:
    """Return a materializer for narrow tables of about ``expected_rows`` rows that avoids writing many small files.

    Shuffle partitions are sized for the session's widest data. If these rows need far fewer, they are repartitioned
    after all keyed operations, into at least as many partitions as there are cores.
    """
    num_partitions = max(
        expected_rows // _ROWS_PER_FILE + 1, spark.sparkContext.defaultParallelism
    )
    if (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        < _COALESCE_THRESHOLD * num_partitions
    ):
        return materialize
    return lambda rows: materialize(rows.repartition(num_partitions))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
