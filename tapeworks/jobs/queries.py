"""Entry points that run the batch jobs on a data directory's landed tables, writing to a new workspace.

Each function reads back and returns the job's output.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.analytics import candles
from tapeworks.functions.times import timestamp_literal
from tapeworks.jobs import daily_candles, retention, tables, topics
from tapeworks.jobs.subscribe import subscribe
from tapeworks.operators import envelopes, frames, history, trades
from tapeworks.operators.queries import (
    envelope_project,
    expand_struct,
    load_watchlist_and_lookups,
)
from tapeworks.operators.records import key_hex, value_hex
from tapeworks.schemas import RECORD_KEY, TRADE_COLUMNS, TRADE_KEY
from tapeworks.sources.landed import (
    FEED_FRAMES,
    PARSED_ENVELOPES,
    RAW_TICKS,
    STORED_TRADES,
    TOPIC_RECORDS,
)
from tapeworks.sources.topics import FolderTopic
from tapeworks.sources.trade_table import TradeTable
from tapeworks.sources.workspace import Workspace, save


def create_scratch_table(spark: SparkSession) -> TradeTable:
    """Return a handle to a trade table in a new workspace. The table itself is not created yet."""
    return TradeTable(spark, Workspace(spark).table("trades"))


def copy_stored_trades(spark: SparkSession, data_dir: str) -> TradeTable:
    """Load the stored trades from ``data_dir`` into a new trade table."""
    return tables.load_export(
        STORED_TRADES.load(spark, data_dir), create_scratch_table(spark)
    )


def subscribe_on_connect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status per connection and watchlist symbol, with subscribe messages for valid symbols."""
    return subscribe(
        *load_watchlist_and_lookups(spark, data_dir),
        Workspace(spark).path("subscriptions")
    )


def parse_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid frames into typed envelopes."""
    return save(envelope_project(spark, data_dir), Workspace(spark).path("envelopes"))


def rejected_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames that the ingest job drops, with their rejection reasons."""
    rejects = frames.rejected(FEED_FRAMES.load(spark, data_dir).select("seq", "frame"))
    return save(rejects, Workspace(spark).path("rejected"))


def encode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the parsed envelopes and return each one's hex payload or rejection reason."""
    workspace = Workspace(spark)
    topic = FolderTopic(workspace.path("topic"))
    rejected = topics.publish_envelopes(
        PARSED_ENVELOPES.load(spark, data_dir), topic, workspace.path("refused")
    )
    published = topic.read(spark).select("origin.seq", value_hex())
    return published.unionByName(
        rejected.select("seq", "reason"), allowMissingColumns=True
    )


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid frames to a new topic in one batch and return its records."""
    topic = FolderTopic(Workspace(spark).path("topic"))
    topic.publish(
        envelopes.encode_records(
            frames.parse_valid_frames(FEED_FRAMES.load(spark, data_dir))
        )
    )
    return topic.read(spark).select("topic", *RECORD_KEY, "msg_timestamp", value_hex())


def decode_topic_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trade in the topic, with its source record and position in that record."""
    return save(expand_struct(spark, data_dir), Workspace(spark).path("ticks"))


def undecodable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that would block a strict consumer, with the number of valid records blocked by each."""
    undecodable = topics.quarantine_undecodable(
        TOPIC_RECORDS.load(spark, data_dir), create_scratch_table(spark).quarantine
    )
    return undecodable.select(
        *RECORD_KEY, "msg_timestamp", value_hex(), "is_first", "n_behind"
    )


def rekey_topic_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the topic keyed by symbol, with one record per source record and symbol."""
    target = FolderTopic(Workspace(spark).path("topic"), "trades_by_symbol")
    return topics.rekey_by_symbol(TOPIC_RECORDS.load(spark, data_dir), target).select(
        *RECORD_KEY, key_hex(), value_hex(), "n_trades"
    )


def trade_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all ticks into an empty trade table in one batch and return its rows."""
    table = create_scratch_table(spark).create()
    table.upsert(trades.last_writes(RAW_TICKS.load(spark, data_dir)))
    return table.read()


def create_and_load_trade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an export into a new table twice, rerun table creation, and summarize by symbol and day."""
    table = tables.load_export(
        STORED_TRADES.load(spark, data_dir), copy_stored_trades(spark, data_dir)
    ).create()
    return tables.summarize_by_day(spark.table(table.ref.identifier))


def backfill_frames_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the frame archive into the stored trades. ``source_seq`` identifies each row's source frame."""
    table = copy_stored_trades(spark, data_dir)
    tables.backfill(FEED_FRAMES.load(spark, data_dir), table)
    return table.last_writes().select(*TRADE_COLUMNS, F.col("seq").alias("source_seq"))


def compact_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the tick log to the last write per symbol and millisecond."""
    return tables.compact_log(
        RAW_TICKS.load(spark, data_dir), Workspace(spark).path("trades")
    )


def compact_trade_table(
    spark: SparkSession,
    data_dir: str,
    last_day: date = date(2025, 3, 9),
    compact_at: datetime = datetime(2025, 3, 12),
) -> DataFrame:
    """Merge ticks into the stored trades, compacting partway through. Return each row with its version count."""
    table = copy_stored_trades(spark, data_dir)
    ticks = RAW_TICKS.load(spark, data_dir)
    is_before_compaction = F.col("received_at") < timestamp_literal(compact_at)
    table.upsert(trades.last_writes(ticks.filter(is_before_compaction)))
    table.compact(last_day=last_day)
    table.upsert(trades.last_writes(ticks.filter(~is_before_compaction)))
    version_counts = (
        table.writes().groupBy(*TRADE_KEY).agg(F.count("*").alias("n_versions"))
    )
    return (
        table.read()
        .join(version_counts, list(TRADE_KEY))
        .select(*TRADE_COLUMNS, "n_versions")
    )


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ticks into the stored trades and return the resulting inserts and updates."""
    change_feed_path = Workspace(spark).path("changes")
    return tables.merge_with_changes(
        RAW_TICKS.load(spark, data_dir),
        copy_stored_trades(spark, data_dir),
        change_feed_path,
    )


def trade_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each overwritten key, with its validity period."""
    return save(
        history.build_version_history(RAW_TICKS.load(spark, data_dir)),
        Workspace(spark).path("history"),
    )


def repair_table_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic into the stored trades and return the inserted rows."""
    return tables.repair(
        TOPIC_RECORDS.load(spark, data_dir), copy_stored_trades(spark, data_dir)
    )


def expire_old_trades(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 3, 8)
) -> DataFrame:
    """Return the stored trades, with those before the cutoff rolled up into hourly summaries."""
    table = copy_stored_trades(spark, data_dir)
    retention.expire(table, cutoff)
    return retention.read_all_tiers(table)


def refresh_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily candles from the stored trades, then merge the ticks and refresh the affected candles."""
    table = copy_stored_trades(spark, data_dir)
    daily_candles.build(table)
    daily_candles.merge_and_refresh(RAW_TICKS.load(spark, data_dir), table)
    return daily_candles.candle_table(table).read()


def candles_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute, five-minute, hourly and daily chart candles."""
    return save(
        candles.build_multi_interval_candles(STORED_TRADES.load(spark, data_dir)),
        Workspace(spark).path("candles"),
    )
