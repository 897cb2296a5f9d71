"""Rebuild point-in-time snapshots and version history of the trade table from the tick log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeworks.functions.times import timestamp_literal
from tapeworks.operators.trades import (
    ARRIVAL_ORDER,
    READABLE_NAMES,
    deduplicate_ticks,
    normalize,
    rename,
    filter_storable,
)
from tapeworks.plans.joins import broadcast_if_small
from tapeworks.plans.sliced import SlicedOrder, running_count, with_quantile_slices
from tapeworks.schemas import TRADE_COLUMNS, TRADE_KEY
from tapeworks.sources.workspace import materialize

_KEY = ["trade_ms", "symbol"]
_VERSION_COLUMNS = (
    "symbol",
    "trade_ms",
    "version_no",
    *ARRIVAL_ORDER,
    "price",
    "volume",
    "valid_from",
    "valid_to",
)


def as_of_arrival(ticks: DataFrame, as_of: datetime) -> DataFrame:
    """Return the table snapshot at arrival time ``as_of``, with an ``overwritten_later`` flag on each row."""
    has_arrived = (F.col("received_at") <= timestamp_literal(as_of)).alias("arrived")
    row_version = F.struct(
        F.struct(*ARRIVAL_ORDER).alias("arrival"),
        "price",
        "volume",
        "trading_condition",
    )
    return (
        normalize(filter_storable(ticks), *ARRIVAL_ORDER, has_arrived)
        .groupBy("trade_ts", "symbol")
        .agg(
            F.max(F.when(F.col("arrived"), row_version)).alias("then"),
            F.max(F.struct(*ARRIVAL_ORDER)).alias("final"),
        )
        .filter(F.col("then").isNotNull())
        .select(*TRADE_KEY, "then.*", "final")
        .select(
            *TRADE_COLUMNS,
            (F.col("final") > F.col("arrival")).alias("overwritten_later"),
        )
    )


def build_version_history(
    ticks: DataFrame, hot_key_threshold: int = 100_000
) -> DataFrame:
    """Return every version of each key written more than once, with its validity interval (SCD Type 2).

    Most keys have few rows and are numbered with a single window. To handle skew, keys with more than
    ``hot_key_threshold`` rows are numbered separately in slices, with the same result.
    """
    writes = rename(
        ticks.withColumnRenamed("received_at", "valid_from"),
        *ARRIVAL_ORDER,
        "valid_from",
    )
    hot_keys = materialize(
        writes.groupBy(*_KEY).count().filter(F.col("count") > hot_key_threshold)
    )
    if hot_keys.isEmpty():
        versions = _number_versions_by_window(writes)
    else:
        hot_keys = broadcast_if_small(hot_keys)
        regular_writes, hot_key_writes = (
            writes.join(hot_keys, _KEY, how) for how in ("left_anti", "left_semi")
        )
        versions = _number_versions_by_window(regular_writes).union(
            _number_versions_by_slice(hot_key_writes)
        )
    return versions.filter((F.col("version_no") > 1) | F.col("valid_to").isNotNull())


def _valid_to(by_arrival: WindowSpec) -> dict[str, Column]:
    return {"valid_to": F.lead("valid_from").over(by_arrival)}


def _number_versions_by_window(writes: DataFrame) -> DataFrame:
    by_arrival = Window.partitionBy(*_KEY).orderBy(*ARRIVAL_ORDER)
    is_first_copy = F.rank().over(by_arrival) == F.row_number().over(by_arrival)
    deduplicated = writes.withColumn("is_first_copy", is_first_copy).filter(
        "is_first_copy"
    )
    versions = deduplicated.withColumn(
        "version_no", F.row_number().over(by_arrival).cast("bigint")
    )
    return versions.withColumns(_valid_to(by_arrival)).select(*_VERSION_COLUMNS)


def _number_versions_by_slice(writes: DataFrame) -> DataFrame:
    deduplicated = materialize(
        deduplicate_ticks(writes, "valid_from", *READABLE_NAMES.values())
    )
    by_arrival = SlicedOrder(_KEY, ARRIVAL_ORDER, F.col("slice"))
    versions = by_arrival.running(
        with_quantile_slices(deduplicated, "seq"), version_no=running_count()
    )
    return by_arrival.neighbours(versions, 1, _valid_to).select(*_VERSION_COLUMNS)
