"""Partition bounds and consumer group offsets for a topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.plans.latest import latest_per_key

POSITION_KEY = ("group_name", "msg_partition")


def get_partition_bounds(records: DataFrame) -> DataFrame:
    """Return each partition's ``first_offset`` (inclusive) and ``end_offset`` (exclusive)."""
    return records.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed ``next_offset`` per group and partition, even if an earlier one was higher."""
    latest_commits = latest_per_key(
        commits, POSITION_KEY, ("committed_at", "commit_id")
    )
    return latest_commits.select(*POSITION_KEY, "next_offset")


def resolve_start_offsets(
    records: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Return one group's start offset per partition: the committed offset if in range, otherwise the earliest."""
    in_range = F.col("next_offset").between(F.col("first_offset"), F.col("end_offset"))
    return (
        get_partition_bounds(records)
        .join(committed_offsets, "msg_partition", "left")
        .select(
            "msg_partition",
            F.when(in_range, F.col("next_offset"))
            .otherwise(F.col("first_offset"))
            .alias("start_offset"),
            F.when(in_range, "commit").otherwise("earliest").alias("started_from"),
        )
    )
