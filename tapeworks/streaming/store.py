"""Streaming jobs that upsert into the trade table.

None uses a watermark or Spark's state store: upserting on the table's key handles duplicate, late and amended
trades regardless of their age.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeworks.functions.times import is_storable
from tapeworks.operators import envelopes, records, symbols, trades
from tapeworks.schemas import RECORD_KEY
from tapeworks.sources.keyed_table import KeyedTable, TableSpec
from tapeworks.sources.landed import SYMBOL_LOOKUPS, WATCHLIST
from tapeworks.sources.topics import Topic
from tapeworks.sources.trade_table import TradeTable
from tapeworks.sources.workspace import cached
from tapeworks.streaming.ingest import feed_to_topic
from tapeworks.streaming.runner import (
    BadDataError,
    Batch,
    StreamingQueryGroup,
    StreamSettings,
    get_previous_start_times,
    start_foreach_batch,
)

OnCorrupt = Literal["stop", "quarantine"]

RECEIPTS = TableSpec(
    "msg_partition bigint, msg_offset bigint, outcome string, n_trades int",
    key=RECORD_KEY,
)
PENDING_TRADES = TableSpec(
    "seq bigint, pos int, session_id bigint, c array<string>, s string, p float, t bigint, v float",
    key=trades.ARRIVAL_ORDER,
)


class CorruptPayloadError(BadDataError):
    """Raised when a record's non-null value cannot be decoded."""


def receipts(table: TradeTable) -> KeyedTable:
    """Return the audit table of record outcomes: 'decoded', 'skipped' (null value) or 'quarantined'."""
    return KeyedTable(table.spark, table.ref.sibling("receipts"), RECEIPTS)


def account(table: TradeTable) -> DataFrame:
    """Count record outcomes and trades per partition. Redelivered records are counted once."""
    outcome_counts = (
        F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in ("decoded", "skipped", "quarantined")
    )
    return (
        receipts(table)
        .create()
        .read()
        .groupBy("msg_partition")
        .agg(*outcome_counts, F.sum("n_trades").alias("n_trades"))
    )


def _upsert(updates: DataFrame, table: TradeTable, batch: Batch) -> None:
    table.upsert(
        updates.withColumn("run_no", F.lit(batch.run_no)), batch.turn_on(table)
    )


@dataclass(frozen=True)
class _RecordWriter:
    """Writes a batch of records. Invalid records are handled first, so "stop" mode fails before any write."""

    table: TradeTable
    on_corrupt: OnCorrupt
    keep_receipts: bool

    def __call__(self, rows: DataFrame, batch: Batch) -> None:
        decoded = records.decode(
            records.select_payloads(rows, "msg_timestamp", "msg_key")
        )
        with cached(records.nullify_decodable_payloads(decoded)) as decoded:
            self._set_aside_faults(decoded, batch)
            updates = records.last_writes(
                envelopes.explode_trades(decoded, *RECORD_KEY, "msg_timestamp")
            )
            _upsert(updates, self.table, batch)
            if self.keep_receipts:
                self._write_receipts(decoded, batch)

    def _set_aside_faults(self, decoded: DataFrame, batch: Batch) -> None:
        is_corrupt = F.col("msg_value").isNotNull()
        timestamps_in_range = is_storable(F.array_min("msg_data.t")) & is_storable(
            F.array_max("msg_data.t")
        )
        first_corrupt, any_unstorable = decoded.select(
            F.min(F.when(is_corrupt, F.struct(*RECORD_KEY))),
            F.bool_or(~timestamps_in_range),
        ).first()
        if first_corrupt and self.on_corrupt == "stop":
            raise CorruptPayloadError(
                "cannot decode partition {}, offset {}".format(*first_corrupt)
            )
        if first_corrupt:
            self.table.quarantine.upsert_copies(
                decoded.filter(is_corrupt), batch.version
            )
        if any_unstorable:
            unstorable = envelopes.explode_trades(
                decoded.filter(~timestamps_in_range), *RECORD_KEY
            ).filter(~is_storable("t"))
            self.table.unstorable.upsert_copies(unstorable, batch.version)

    def _write_receipts(self, decoded: DataFrame, batch: Batch) -> None:
        outcome = F.when(F.col("is_decodable"), "decoded").when(
            F.col("msg_value").isNull(), "skipped"
        )
        columns = {
            "outcome": outcome.otherwise("quarantined"),
            "n_trades": F.zeroifnull(F.array_size("msg_data")),
        }
        receipts(self.table).create().upsert_copies(
            decoded.withColumns(columns), batch.version
        )


def topic_to_table(
    topic: Topic,
    table: TradeTable,
    settings: StreamSettings,
    start: Literal["latest", "earliest"] = "latest",
    on_corrupt: OnCorrupt = "stop",
    keep_receipts: bool = False,
) -> StreamingQuery:
    """Start the main job, which decodes topic records and upserts their trades into the table.

    ``start`` applies to the first run only; later runs resume from the checkpoint. Null values are skipped.
    Depending on ``on_corrupt``, a corrupt value either fails the job before any of its batch is written or goes to
    ``table.quarantine``. Trades with out-of-range timestamps go to ``table.unstorable``.
    """
    if start not in ("latest", "earliest") or on_corrupt not in ("stop", "quarantine"):
        raise ValueError(f"unknown start {start!r} or on_corrupt {on_corrupt!r}")
    for output in (table, table.quarantine, table.unstorable):
        output.create()
    if start == "latest" and not get_previous_start_times(table.spark, settings):
        topic.skip_backlog(table.spark, settings.checkpoint)
    stream = topic.stream(table.spark, start, settings.files_per_batch)
    return start_foreach_batch(
        stream, _RecordWriter(table, on_corrupt, keep_receipts), settings
    )


def ticks_to_table(
    ticks: DataFrame, table: TradeTable, settings: StreamSettings
) -> StreamingQuery:
    """Upsert a stream of ticks, overwriting earlier writes by other jobs. The latest arrival wins for each key."""
    table.create()
    return start_foreach_batch(
        ticks,
        lambda rows, batch: _upsert(trades.last_writes(rows), table, batch),
        settings,
    )


def get_pending_trades_table(table: TradeTable) -> KeyedTable:
    """Return the table of trades whose watchlist symbol is not yet confirmed by a lookup in their session."""
    return KeyedTable(table.spark, table.ref.sibling("held"), PENDING_TRADES)


@dataclass(frozen=True)
class _SubscribedWriter:
    """Upserts a batch's subscribed trades and buffers those still awaiting a lookup.

    A batch contains topic records and notifications that a session (``looked_up_in``) has new lookups.
    """

    table: TradeTable
    watchlist: str
    lookups: str

    def __call__(self, rows: DataFrame, batch: Batch) -> None:
        pending_table = get_pending_trades_table(self.table)
        incoming = records.decode_trades(
            rows.filter(F.col("looked_up_in").isNull()),
            "origin.seq",
            "origin.session_id",
        )
        ticks = incoming.select(*pending_table.columns, F.lit(False).alias("was_held"))
        if not pending_table.is_unwritten():
            pending = pending_table.read(
                symbols.in_session_range(rows, "looked_up_in")
                & (F.col("version") < batch.version)
            )
            ticks = ticks.union(pending.withColumn("was_held", F.lit(True)))
        with cached(ticks) as ticks, cached(self._judged(ticks)) as flagged_ticks:
            _upsert(
                trades.last_writes(flagged_ticks.filter("is_subscribed")),
                self.table,
                batch,
            )
            changed = flagged_ticks.filter(F.col("is_subscribed") == F.col("was_held"))
            pending_table.upsert(
                changed.withColumnRenamed("was_held", "deleted"), batch.version
            )

    def _judged(self, ticks: DataFrame) -> DataFrame:
        """Filter ticks to watchlist symbols and add ``is_subscribed`` based on their session's subscriptions."""
        spark = ticks.sparkSession
        watchlist = WATCHLIST.read(spark, self.watchlist)
        lookups = SYMBOL_LOOKUPS.read(spark, self.lookups).filter(
            symbols.in_session_range(ticks, "session_id")
        )
        subscriptions = symbols.get_session_subscriptions(
            watchlist, lookups
        ).withColumn("is_subscribed", F.lit(True))
        watched_symbols, subscriptions = (
            df.withColumnRenamed("symbol", "s") for df in (watchlist, subscriptions)
        )
        flagged_ticks = ticks.join(watched_symbols, "s", "left_semi").join(
            subscriptions, ["session_id", "s"], "left"
        )
        return flagged_ticks.fillna({"is_subscribed": False})


def feed_to_table(
    feed: DataFrame,
    watchlist_path: str,
    lookups_path: str,
    topic: Topic,
    table: TradeTable,
    settings: StreamSettings,
    rejected_path: str,
) -> StreamingQueryGroup:
    """Start the end-to-end pipeline: publish valid frames, consume the topic and upsert the subscribed trades.

    A trade is kept if its frame's session validated its symbol. Until then, trades for watchlist symbols are buffered
    (see ``get_pending_trades_table``), so lookups may land before or after their frames. The watchlist is reloaded
    for every batch. The topic must be dedicated to this job.
    """

    def start_store_query() -> StreamingQuery:
        published = topic.stream(table.spark, "earliest", settings.files_per_batch)
        lookup_events = SYMBOL_LOOKUPS.stream(table.spark, lookups_path).select(
            F.col("session_id").alias("looked_up_in")
        )
        combined = published.select(*RECORD_KEY, "msg_value", "origin").unionByName(
            lookup_events, allowMissingColumns=True
        )
        return start_foreach_batch(
            combined,
            _SubscribedWriter(table, watchlist_path, lookups_path),
            settings.stage("store"),
        )

    get_pending_trades_table(table.create()).create()
    stages = StreamingQueryGroup(settings).add(
        lambda: feed_to_topic(feed, topic, settings.stage("ingest"), rejected_path)
    )
    return stages.add(start_store_query)
