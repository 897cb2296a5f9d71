"""Base classes for live tables maintained from a tick stream by incremental aggregation or recomputation."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeworks.analytics.series import interval_start
from tapeworks.functions.times import MINUTE
from tapeworks.operators import trades
from tapeworks.operators.trades import ARRIVAL_ORDER
from tapeworks.plans.joins import broadcast_if_small
from tapeworks.plans.latest import latest_per_key
from tapeworks.schemas import TRADE_KEY
from tapeworks.sources.keyed_table import KeyedTable, TableSpec, TableRef
from tapeworks.sources.workspace import cached
from tapeworks.streaming.runner import Batch, StreamSettings, start_foreach_batch

SEEN_TICKS = TableSpec(
    "seq bigint, pos int, received_at timestamp_ntz",
    key=ARRIVAL_ORDER,
    time="received_at",
)
KEYED_PRICES = TableSpec(
    columns="symbol string, trade_ts timestamp_ntz, price float, volume float",
    key=TRADE_KEY,
    time="trade_ts",
    bookkeeping="seq bigint, pos int",
    order=ARRIVAL_ORDER,
)


def before(batch: Batch) -> Column:
    """Return a filter for rows from earlier batches, excluding partial writes from a failed attempt at this one."""
    return F.col("version") < batch.version


class LiveTable(ABC):
    """A keyed table that is updated after every micro-batch."""

    layout: ClassVar[TableSpec]

    def __init__(self, spark: SparkSession, ref: TableRef):
        self.table = KeyedTable(spark, ref, self.layout).create()
        self._tables = [self.table]

    def start(
        self, stream: DataFrame, settings: StreamSettings, output_mode: str = "append"
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            if settings.compacts_before(batch):
                self.compact(batch)
            self.update(batch_df, batch)

        return start_foreach_batch(stream, process_batch, settings, output_mode)

    def read(self) -> DataFrame:
        return self.table.read()

    def compact(self, next_batch: Batch | None = None) -> None:
        """Compact the table and its state tables as of just before ``next_batch``, dropping superseded rows.

        If ``next_batch`` is omitted, the stream must have terminated cleanly.
        """
        for table in self._tables:
            table.compact(
                scope=(
                    before(next_batch)
                    if next_batch and "version" in table.layout.order
                    else None
                )
            )

    def _history(self, suffix: str, spec: TableSpec) -> KeyedTable:
        """Create and register a sibling table that stores state across batches."""
        self._tables.append(
            KeyedTable(self.table.spark, self.table.ref.sibling(suffix), spec).create()
        )
        return self._tables[-1]

    @abstractmethod
    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        """Apply one micro-batch. Retrying the latest batch is idempotent, whether it completed or failed."""


class AdditiveTable(LiveTable):
    """A table of additive aggregates over distinct ticks. Tracks processed ticks to avoid double counting."""

    def __init__(self, spark: SparkSession, ref: TableRef):
        super().__init__(spark, ref)
        self.seen = self._history("seen", SEEN_TICKS)

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        normalized = trades.normalize(
            trades.filter_storable(batch_df), *ARRIVAL_ORDER, "received_at"
        )
        with cached(
            trades.deduplicate_ticks(
                normalized, *TRADE_KEY, "price", "volume", "received_at"
            )
        ) as deduped_df:
            seen_ticks = self.seen.writes(self.seen.near(deduped_df) & before(batch))
            self.add(
                deduped_df.join(seen_ticks, list(ARRIVAL_ORDER), "left_anti"),
                deduped_df,
                batch,
            )
            self.seen.upsert(deduped_df, batch.version)

    @abstractmethod
    def add(self, new_trades: DataFrame, batch_trades: DataFrame, batch: Batch) -> None:
        """Aggregate ``new_trades``. ``batch_trades`` is a superset that is cheaper to scan for time ranges."""


class RecomputedTable(LiveTable):
    """A table derived from the last write per symbol and millisecond, where a tick can overwrite an earlier one.

    Stores those writes as state and recomputes each symbol's intervals affected by a batch.
    """

    def __init__(
        self, spark: SparkSession, ref: TableRef, width: int = MINUTE, reach: int = 0
    ):
        """``width`` is the interval length in milliseconds; ``reach`` is how many intervals to read on each side."""
        super().__init__(spark, ref)
        self.prices = self._history("prices", KEYED_PRICES)
        self.width, self.reach = width, reach

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(trades.last_writes(batch_df).drop("trading_condition")) as updates:
            self.recompute(self._with_history(updates), updates, batch)
            self.prices.upsert(updates)

    def _with_history(self, updates: DataFrame) -> DataFrame:
        if self.prices.is_unwritten():
            return updates
        stored = self.prices.writes(
            self.prices.near(updates, margin=(self.reach + 1) * self.width)
        )
        history = self.around(stored, updates, -self.reach, self.reach).select(
            *updates.columns
        )
        return latest_per_key(updates.union(history), TRADE_KEY, ARRIVAL_ORDER)

    def around(
        self, df: DataFrame, updates: DataFrame, first: int, last: int
    ) -> DataFrame:
        """Return the rows that fall ``first`` to ``last`` intervals (inclusive) after an update to the same symbol."""
        interval_col = interval_start(self.width).alias("_interval")
        shifted = F.array(
            *(F.col("_interval") + step * self.width for step in range(first, last + 1))
        )
        updated_intervals = updates.select(interval_col, "symbol").distinct()
        target_intervals = broadcast_if_small(
            updated_intervals.withColumn("_interval", F.explode(shifted))
        )
        return (
            df.select("*", interval_col)
            .join(target_intervals, updated_intervals.columns, "left_semi")
            .drop("_interval")
        )

    @abstractmethod
    def recompute(
        self, current_trades: DataFrame, updates: DataFrame, batch: Batch
    ) -> None:
        """Recompute results from ``current_trades``, the latest trade per key in and around the updated intervals."""
