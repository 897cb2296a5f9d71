"""Live one-minute candles."""

from pyspark.sql import DataFrame

from tapeworks.analytics.candles import CANDLE_COLUMNS, candles
from tapeworks.functions.times import from_millis
from tapeworks.sources.keyed_table import TableSpec
from tapeworks.streaming.live.base import RecomputedTable
from tapeworks.streaming.runner import Batch


class MinuteCandles(RecomputedTable):
    """Candles kept consistent with the keyed table: overwriting a trade can lower a high or delete a candle."""

    layout = TableSpec(
        columns=f"symbol string, minute_start timestamp_ntz, {CANDLE_COLUMNS}",
        key=("symbol", "minute_start"),
        time="minute_start",
    )

    def recompute(
        self, current_trades: DataFrame, updates: DataFrame, batch: Batch
    ) -> None:
        self.table.upsert(
            candles(current_trades, self.width).withColumn(
                "minute_start", from_millis("start")
            ),
            batch.version,
        )
