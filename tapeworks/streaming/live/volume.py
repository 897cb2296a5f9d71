"""Live volume over sliding windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.analytics.series import interval_start, filter_valid_prices_and_volumes
from tapeworks.functions.times import MINUTE, from_millis
from tapeworks.sources.keyed_table import TableSpec, TableRef
from tapeworks.streaming.live.base import AdditiveTable, before
from tapeworks.streaming.runner import Batch

_SUM_COLUMNS = ("n_trades", "total_volume", "turnover")


class SlidingVolume(AdditiveTable):
    """Trade count, volume and VWAP per symbol over sliding windows with a one-minute slide."""

    layout = TableSpec(
        columns="symbol string, window_start timestamp_ntz, n_trades bigint, total_volume double, vwap double",
        key=("symbol", "window_start"),
        time="window_start",
        bookkeeping="version bigint, turnover double",
    )

    def __init__(self, spark: SparkSession, ref: TableRef, minutes: int = 5):
        super().__init__(spark, ref)
        self.minutes = minutes

    def add(self, new_trades: DataFrame, batch_df: DataFrame, batch: Batch) -> None:
        # Pre-aggregate by minute to avoid exploding every trade into each of its windows.
        window_starts = F.array(
            *(
                from_millis("minute") - timedelta(minutes=offset)
                for offset in range(self.minutes)
            )
        )
        increments = (
            filter_valid_prices_and_volumes(new_trades)
            .groupBy("symbol", interval_start(MINUTE).alias("minute"))
            .agg(
                F.count("*").alias("n_trades"),
                F.sum("volume").alias("total_volume"),
                F.sum(F.col("price") * F.col("volume")).alias("turnover"),
            )
            .withColumn("window_start", F.explode(window_starts))
            .groupBy(*self.layout.key)
            .agg(*(F.sum(name).alias(f"added_{name}") for name in _SUM_COLUMNS))
        )
        stored = self.table.last_writes(
            self.table.near(batch_df, "trade_ts", self.minutes * MINUTE) & before(batch)
        )
        totals = increments.join(stored, list(self.layout.key), "left").select(
            *self.layout.key,
            *(
                (F.zeroifnull(name) + F.col(f"added_{name}")).alias(name)
                for name in _SUM_COLUMNS
            ),
        )
        self.table.upsert(
            totals.withColumn("vwap", F.col("turnover") / F.col("total_volume")),
            batch.version,
        )
