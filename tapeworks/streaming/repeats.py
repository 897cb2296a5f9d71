"""Deduplication across micro-batches without scanning the full history for every batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.sources import files
from tapeworks.streaming.runner import Batch


def deduplicate_against_history(
    df: DataFrame,
    batch: Batch,
    key_cols: Sequence[str],
    seq_col: str,
    partition_col: str | None,
    read_history: Callable[[], DataFrame],
) -> DataFrame:
    """Drop rows whose ``key_cols`` match a row from an earlier batch.

    ``seq_col`` is a key column that mostly increases within each ``partition_col`` value, such as a partition offset.
    Every batch saves its high-water marks in the checkpoint. ``read_history`` is called only if some rows are at or
    below their partition's mark, and the history is then filtered to the sequence range of those rows.
    """
    spark = df.sparkSession
    marks_dir = f"{batch.checkpoint}/marks"
    offsets = df.select(
        (F.col(partition_col) if partition_col else F.lit(0)).alias("lane"),
        F.col(seq_col).alias("number"),
    )
    min_seq = max_seq = None
    if files.exists(spark, previous_path := f"{marks_dir}/{batch.batch_id - 1}"):
        previous_marks = spark.read.schema(offsets.schema).parquet(previous_path)
        overlap = offsets.join(
            previous_marks.withColumnRenamed("number", "mark"), "lane"
        ).filter("number <= mark")
        min_seq, max_seq = overlap.select(F.min("number"), F.max("number")).first()
        offsets = offsets.union(previous_marks)
    high_water_marks = offsets.groupBy("lane").agg(F.max("number").alias("number"))
    files.append_idempotently(
        high_water_marks, f"{marks_dir}/{batch.batch_id}", batch.label
    )
    return (
        df
        if min_seq is None
        else df.join(
            read_history().filter(F.col(seq_col).between(min_seq, max_seq)),
            list(key_cols),
            "left_anti",
        )
    )
