"""Live alerts on price jumps."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tapeworks.analytics.series import filter_valid_prices, time_order
from tapeworks.functions.numbers import differs_by_more_than
from tapeworks.functions.times import MINUTE, to_millis
from tapeworks.schemas import TRADE_KEY
from tapeworks.sources.keyed_table import TableSpec, TableRef
from tapeworks.streaming.live.base import RecomputedTable, before
from tapeworks.streaming.runner import Batch


class PriceJumpAlerts(RecomputedTable):
    """Trades whose price differs by more than ``percent`` from the previous trade, if it is within ``within_ms``.

    A late or updated trade can change the alerts in its own interval and the next. Alerts that no longer
    apply are retracted.
    """

    layout = TableSpec(
        columns="symbol string, trade_ts timestamp_ntz, price float, previous_ts timestamp_ntz, "
        "previous_price float",
        key=TRADE_KEY,
        time="trade_ts",
    )

    def __init__(
        self,
        spark: SparkSession,
        ref: TableRef,
        percent: float = 2,
        within_ms: int = MINUTE,
    ):
        super().__init__(spark, ref, width=within_ms, reach=1)
        self.percent = percent

    def recompute(
        self, current_trades: DataFrame, updates: DataFrame, batch: Batch
    ) -> None:
        def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                "previous_ts": F.lag("trade_ts").over(window),
                "previous_price": F.lag("price").over(window),
            }

        lagged_df = time_order().neighbours(
            filter_valid_prices(current_trades), 1, build_lag_columns
        )
        alerts = lagged_df.filter(
            differs_by_more_than(F.col("price"), F.col("previous_price"), self.percent)
            & (to_millis("trade_ts") - to_millis("previous_ts") <= self.width)
        )
        self.table.upsert(alerts, batch.version, delete=self._in_doubt(updates, batch))

    def _in_doubt(self, updates: DataFrame, batch: Batch) -> DataFrame | None:
        """Return the existing alerts that the updates may have invalidated."""
        if self.table.is_unwritten():
            return None
        existing_alerts = self.table.read(
            self.table.near(updates, margin=2 * self.width) & before(batch)
        )
        return self.around(existing_alerts, updates, 0, 1)
