"""The trade table, with one row per symbol and millisecond, and its dead-letter tables."""

from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks import schemas
from tapeworks.functions.times import to_naive_utc, timestamp_literal
from tapeworks.sources.keyed_table import KeyedTable, TableSpec, TableRef
from tapeworks.sources.mirrors import Mirror
from tapeworks.sources.workspace import cached

TRADES = TableSpec(
    columns=schemas.STORED_TRADES,
    key=schemas.TRADE_KEY,
    time="trade_ts",
    bookkeeping="version bigint, sent_ms bigint, source_partition bigint, seq bigint, pos int, run_no int",
    order=schemas.WRITE_ORDER,
    sorted_files=True,
)

QUARANTINED_RECORDS = TableSpec(
    columns="msg_partition bigint, msg_offset bigint, msg_timestamp timestamp_ntz, msg_key binary, "
    "msg_value binary",
    key=schemas.RECORD_KEY,
)

UNSTORABLE_TRADES = TableSpec(
    columns="msg_partition bigint, msg_offset bigint, pos int, c array<string>, s string, p float, t bigint, "
    "v float",
    key=(*schemas.RECORD_KEY, "pos"),
)

REJECTED_FRAMES = TableSpec(
    columns=f"{schemas.FEED_FRAMES}, reason string", key=("seq",)
)


class TradeTable(KeyedTable):
    """The five-column trade table, keyed by symbol and timestamp. The last write replaces the row, nulls included.

    For each key in a write, the optional ``mirror`` receives the table's current row, which may not be the incoming
    one. If an upsert or expiry fails after updating only one of the two, retrying it restores consistency.
    """

    def __init__(
        self, spark: SparkSession, ref: TableRef, mirror: Mirror | None = None
    ):
        super().__init__(spark, ref, TRADES)
        self.mirror = mirror

    def create(self) -> Self:
        if self.mirror is not None:
            self.mirror.create()
        return super().create()

    def upsert(
        self, df: DataFrame, version: int | None = None, delete: DataFrame | None = None
    ) -> None:
        if self.mirror is None:
            return super().upsert(df, version, delete)
        key_cols = list(schemas.TRADE_KEY)
        with cached(df) as df:
            super().upsert(df, version, delete)
            keys_df = (
                df.select(key_cols)
                if delete is None
                else df.select(key_cols).union(delete.select(key_cols))
            )
            latest_df = self.latest(
                self.writes(self.near(keys_df)).join(keys_df, key_cols, "left_semi")
            )
            with cached(latest_df.select(*self.columns, "deleted")) as changes:
                self.mirror.send(changes)

    def expire(self, cutoff: datetime, generation: int | None = None) -> None:
        generation = generation or self.begin_rewrite()
        if self.mirror is not None:
            self.mirror.send(
                self.read(self.before(cutoff, generation)).withColumn(
                    "deleted", F.lit(True)
                )
            )
        super().expire(cutoff, generation)

    def read_range(self, symbol: str, start: datetime, end: datetime) -> DataFrame:
        """Return one symbol's trades in ``[start, end)``, scanning only the day partitions in that range."""
        return self.read(
            F.col("day").between(
                to_naive_utc(start).date().isoformat(),
                to_naive_utc(end).date().isoformat(),
            )
            & (F.col("symbol") == symbol)
            & (F.col("trade_ts") >= timestamp_literal(start))
            & (F.col("trade_ts") < timestamp_literal(end))
        )

    @property
    def quarantine(self) -> KeyedTable:
        """Undecodable records, with their raw bytes preserved."""
        return KeyedTable(
            self.spark, self.ref.sibling("quarantine"), QUARANTINED_RECORDS
        )

    @property
    def unstorable(self) -> KeyedTable:
        """Trades from a topic whose event time cannot be represented as a timestamp."""
        return KeyedTable(self.spark, self.ref.sibling("unstorable"), UNSTORABLE_TRADES)

    @property
    def rejected(self) -> KeyedTable:
        """Frames rejected during a backfill, with the rejection reason."""
        return KeyedTable(self.spark, self.ref.sibling("rejected"), REJECTED_FRAMES)
