"""Topic metrics: partition load, offset gaps and consumer lag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.functions.times import HOUR, SECOND, floor_to, from_millis, to_millis
from tapeworks.operators import offsets
from tapeworks.operators.offsets import POSITION_KEY
from tapeworks.plans.joins import cross_join_dimension
from tapeworks.plans.sliced import SlicedOrder, running_max, running_min, running_sum
from tapeworks.schemas import RECORD_KEY
from tapeworks.sources.workspace import materialize

OFFSETS_PER_SLICE = 65_536


def _partition_order(sort_key: Column) -> SlicedOrder:
    return SlicedOrder(
        ["msg_partition"], [sort_key], floor_to(sort_key, OFFSETS_PER_SLICE)
    )


def _record_times(records: DataFrame) -> DataFrame:
    return records.select(*RECORD_KEY, "msg_timestamp").distinct()


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive records in each partition."""
    offset = F.col("msg_offset")
    prev_offset = F.col("previous")
    with_previous = _partition_order(offset).neighbours(
        _record_times(records),
        1,
        lambda window: {
            "previous": F.lag(offset).over(window),
            "before_at": F.lag("msg_timestamp").over(window),
        },
    )
    return with_previous.filter(offset - prev_offset > 1).select(
        "msg_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("n_missing"),
        "before_at",
        F.col("msg_timestamp").alias("after_at"),
    )


def compute_partition_load(records: DataFrame) -> DataFrame:
    """Compute each partition's hourly record count, bytes, peak records per second and share of records."""
    second = floor_to(to_millis("msg_timestamp"), SECOND).alias("second")
    payload_size = (
        F.coalesce(F.octet_length("msg_value"), F.lit(0)).cast("bigint").alias("size")
    )
    hourly_stats = (
        records.select(*RECORD_KEY, second, payload_size)
        .distinct()
        .groupBy("msg_partition", "second")
        .agg(
            F.count("*").alias("n"),
            F.sum("size").alias("bytes"),
            F.max("size").alias("largest"),
        )
        .groupBy(
            from_millis(floor_to("second", HOUR)).alias("hour_start"), "msg_partition"
        )
        .agg(
            F.sum("n").alias("n_records"),
            F.sum("bytes").alias("n_bytes"),
            F.max("largest").alias("max_bytes"),
            F.max("n").alias("peak_per_second"),
        )
    )
    hour_total = F.sum("n_records").over(Window.partitionBy("hour_start"))
    return hourly_stats.withColumn("record_share", F.col("n_records") / hour_total)


def compute_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the unread record count and oldest unread timestamp per consumer group and partition.

    Consumer positions are unioned with the records, so one pass in descending offset order covers all groups.
    """
    committed_offset = F.col("next_offset")
    # A group without a valid committed offset starts from the earliest offset; `greatest` ignores nulls.
    start_offset = F.greatest(
        F.when(committed_offset <= F.col("end_offset"), committed_offset),
        "first_offset",
    )
    positions = materialize(
        cross_join_dimension(
            commits.select("group_name").distinct(),
            materialize(offsets.get_partition_bounds(records)),
        )
        .join(offsets.get_committed_offsets(commits), list(POSITION_KEY), "left")
        .withColumn("msg_offset", start_offset)
    )
    combined_offsets = (
        records.select(*RECORD_KEY, "msg_timestamp")
        .unionByName(positions.select(*RECORD_KEY), allowMissingColumns=True)
        .groupBy(*RECORD_KEY)
        .agg(
            F.min("msg_timestamp").alias("at"),
            F.bool_or(F.col("msg_timestamp").isNull()).alias("is_position"),
        )
    )
    backlog = _partition_order(-F.col("msg_offset")).running(
        combined_offsets,
        n_unread=running_sum(F.col("at").isNotNull().cast("int")),
        oldest_unread_at=running_min("at"),
    )
    return positions.join(backlog.filter("is_position"), list(RECORD_KEY)).select(
        *POSITION_KEY,
        committed_offset.alias("committed_offset"),
        "end_offset",
        "n_unread",
        "oldest_unread_at",
    )


def find_blocking_records(decoded_records: DataFrame) -> DataFrame:
    """Find undecodable records (poison pills) and count the decodable records between each and the next.

    ``is_first`` flags the first per partition. ``decoded_records`` must be deduplicated and have ``is_decodable``.
    """
    undecodable_offset = F.when(~F.col("is_decodable"), F.col("msg_offset"))
    with_blocking_offsets = _partition_order(F.col("msg_offset")).running(
        decoded_records.select(*RECORD_KEY, "is_decodable"),
        behind=running_max(undecodable_offset),
        first=running_min(undecodable_offset),
    )
    return (
        with_blocking_offsets.filter(F.col("behind").isNotNull())
        .groupBy("msg_partition", F.col("behind").alias("msg_offset"))
        .agg(
            F.bool_or(F.col("behind") == F.col("first")).alias("is_first"),
            F.count_if("is_decodable").alias("n_behind"),
        )
    )
