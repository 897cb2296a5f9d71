"""Incrementally maintain a table of daily candles from the trade table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.analytics.candles import CANDLE_COLUMNS, candles
from tapeworks.analytics.series import trade_date
from tapeworks.functions.times import DAY, utc_date
from tapeworks.operators import trades
from tapeworks.plans.joins import broadcast_if_small
from tapeworks.sources.keyed_table import KeyedTable, TableSpec
from tapeworks.sources.trade_table import TradeTable
from tapeworks.sources.workspace import materialize

DAILY_CANDLES = TableSpec(
    columns=f"symbol string, trade_date date, {CANDLE_COLUMNS}, refreshed boolean",
    key=("symbol", "trade_date"),
)


def candle_table(table: TradeTable) -> KeyedTable:
    """Return the daily candle table for a trade table. ``refreshed`` flags candles rewritten by a merge."""
    return KeyedTable(
        table.spark, table.ref.sibling("daily_candles"), DAILY_CANDLES
    ).create()


def _write_candles(rows: DataFrame, table: TradeTable, refreshed: bool) -> None:
    columns = {"trade_date": utc_date("start"), "refreshed": F.lit(refreshed)}
    candle_table(table).upsert(candles(rows, DAY).withColumns(columns))


def build(table: TradeTable) -> None:
    """Compute and upsert daily candles for the entire trade table."""
    _write_candles(table.create().read(), table, refreshed=False)


def merge_and_refresh(ticks: DataFrame, table: TradeTable) -> None:
    """Merge ticks into the trade table, then update, insert or delete the candles for the affected days."""
    table.create().upsert(trades.last_writes(ticks))
    affected_keys = materialize(
        trades.table_writes(ticks).select("symbol", trade_date()).distinct()
    )
    noon = F.col("trade_date").cast("timestamp_ntz") + timedelta(hours=12)
    candidates = table.read(
        table.near(affected_keys.withColumn("trade_ts", noon), margin=DAY // 2)
    ).select("*", trade_date())
    affected_trades = candidates.join(
        broadcast_if_small(affected_keys), list(DAILY_CANDLES.key), "left_semi"
    )
    _write_candles(affected_trades, table, refreshed=True)
