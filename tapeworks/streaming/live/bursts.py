"""Live sessionization of trades into activity bursts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeworks.analytics.series import interval_start
from tapeworks.functions.numbers import positive_or_zero
from tapeworks.functions.times import SECOND, to_millis
from tapeworks.plans.spans import TimeSpans
from tapeworks.sources.keyed_table import TableSpec, TableRef
from tapeworks.streaming.live.base import AdditiveTable, before
from tapeworks.streaming.runner import Batch


class ActivityBursts(AdditiveTable):
    """Session windows of a symbol's trades with no gap longer than ``gap_ms``. A late trade can merge two bursts.

    A busy symbol may have no gaps, so sorting all its trades together is avoided. Trades in the same ``gap_ms``
    interval always share a burst, so they are pre-aggregated per interval and then merged with the stored bursts.
    """

    layout = TableSpec(
        columns="symbol string, first_ts timestamp_ntz, last_ts timestamp_ntz, n_trades bigint, "
        "total_volume double",
        key=("symbol", "first_ts", "last_ts"),
        time="last_ts",
    )

    def __init__(self, spark: SparkSession, ref: TableRef, gap_ms: int = 30 * SECOND):
        super().__init__(spark, ref)
        self.gap_ms = gap_ms

    def add(self, new_trades: DataFrame, batch_trades: DataFrame, batch: Batch) -> None:
        new_segments = new_trades.groupBy("symbol", interval_start(self.gap_ms)).agg(
            F.min("trade_ts").alias("first_ts"),
            F.max("trade_ts").alias("last_ts"),
            F.count("*").alias("n_trades"),
            F.sum(positive_or_zero("volume")).alias("total_volume"),
            F.lit(True).alias("is_fresh"),
        )
        stored = self._stored_near(batch_trades, batch).withColumn(
            "is_fresh", F.lit(False)
        )
        affected_segments = self._in_changed_bursts(
            new_segments.select(*self.table.columns, "is_fresh").union(stored)
        )
        bursts = affected_segments.groupBy("symbol", "burst_no").agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_trades").alias("n_trades"),
            F.sum("total_volume").alias("total_volume"),
        )
        superseded = (
            None
            if self.table.is_unwritten()
            else affected_segments.filter(~F.col("is_fresh"))
        )
        self.table.upsert(bursts, batch.version, delete=superseded)

    def _stored_near(self, batch_trades: DataFrame, batch: Batch) -> DataFrame:
        spans = (
            TimeSpans()
            if self.table.is_unwritten()
            else TimeSpans.around(batch_trades, "trade_ts", self.gap_ms)
        )
        return self.table.read(
            spans.from_first_day()
            & spans.overlap("first_ts", "last_ts")
            & before(batch)
        )

    def _in_changed_bursts(self, segments: DataFrame) -> DataFrame:
        """Assign each segment a burst number, and return the segments of bursts that contain new trades."""
        symbol_window = Window.partitionBy("symbol").orderBy("first_ts", "last_ts")
        max_previous_end = F.max("last_ts").over(
            symbol_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            segments.withColumn(
                "opens",
                to_millis("first_ts") - to_millis(max_previous_end) > self.gap_ms,
            )
            .withColumn("burst_no", F.count_if("opens").over(symbol_window))
            .withColumn(
                "changed",
                F.bool_or("is_fresh").over(Window.partitionBy("symbol", "burst_no")),
            )
            .filter("changed")
        )
