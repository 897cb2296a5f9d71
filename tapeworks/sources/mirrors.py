"""Serving stores replicated from the trade table, with last-write-wins semantics per key."""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks import schemas
from tapeworks.functions.times import to_millis
from tapeworks.sources.keyed_table import KeyedTable, TableSpec, TableRef

SERVED_TRADES = TableSpec(
    schemas.STORED_TRADES, key=schemas.TRADE_KEY, time="trade_ts", sorted_files=True
)


class Mirror(Protocol):
    def create(self) -> object:
        """Create the store's namespace and table if they do not exist."""

    def send(self, changes: DataFrame) -> None:
        """Apply a change set with one row per key: the five trade columns and a ``deleted`` flag."""


class ServingTable(KeyedTable):
    """A replica table in the catalog with the five trade columns and no source metadata."""

    def __init__(self, spark: SparkSession, ref: TableRef):
        super().__init__(spark, ref, SERVED_TRADES)

    def send(self, changes: DataFrame) -> None:
        self.upsert(changes)


@dataclass(frozen=True)
class ConnectorMirror:
    """An external store, such as Cassandra, whose connector upserts rows by (symbol, timestamp).

    ``format`` and ``options`` are passed through to Spark's writer. It cannot delete rows, so a delete fails the job.
    """

    format: str
    options: dict[str, str] = field(default_factory=dict)

    def create(self) -> None:
        """No-op: the target table must already exist."""

    def send(self, changes: DataFrame) -> None:
        if not changes.filter("deleted").isEmpty():
            raise NotImplementedError(
                f"trades cannot be deleted through the {self.format} connector"
            )
        timestamp = F.timestamp_millis(to_millis("trade_ts")).alias("timestamp")
        trades = changes.select(
            "symbol", "price", timestamp, "volume", "trading_condition"
        )
        trades.write.format(self.format).options(**self.options).mode("append").save()
