"""Named streaming queries that read a data directory's landed tables and write to a new workspace.

Each query processes all available input, then reads back and returns its output.
"""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.jobs.queries import create_scratch_table
from tapeworks.operators import symbols, trades
from tapeworks.operators.queries import load_watchlist_and_lookups
from tapeworks.operators.records import key_hex, value_hex
from tapeworks.schemas import RECORD_KEY
from tapeworks.sources.landed import (
    FEED_FRAMES,
    OFFSET_COMMITS,
    RAW_TICKS,
    SYMBOL_LOOKUPS,
    TOPIC_RECORDS,
    WATCHLIST,
    LandedTable,
)
from tapeworks.sources.topics import FolderTopic
from tapeworks.sources.workspace import Workspace
from tapeworks.streaming import consume, ingest, live, store
from tapeworks.streaming.runner import StreamSettings, start_append_stream

log = logging.getLogger(__name__)


def _create_settings(spark: SparkSession) -> StreamSettings:
    return StreamSettings(Workspace(spark).path("checkpoint"))


def _read_stream(spark: SparkSession, data_dir: str, source: LandedTable) -> DataFrame:
    return source.stream(spark, source.path(data_dir))


def _landed_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(TOPIC_RECORDS.path(data_dir))


def _run_append_stream(stream: DataFrame) -> DataFrame:
    spark = stream.sparkSession
    output_path = Workspace(spark).path("output")
    start_append_stream(stream, output_path, _create_settings(spark)).awaitTermination()
    return spark.read.schema(stream.schema).parquet(output_path)


def _run_live_table(table_cls: type[live.LiveTable], stream: DataFrame) -> DataFrame:
    spark = stream.sparkSession
    table = table_cls(spark, Workspace(spark).table("live"))
    table.start(stream, _create_settings(spark)).awaitTermination()
    return table.read()


def frame_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed frames as read by the streaming source."""
    return _run_append_stream(_read_stream(spark, data_dir, FEED_FRAMES))


def topic_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all topic records as read by the streaming source, with hex-encoded keys and values."""
    records = _run_append_stream(_landed_topic(data_dir).stream(spark, "earliest"))
    return records.select("topic", *RECORD_KEY, "msg_timestamp", key_hex(), value_hex())


def stream_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the frames into a topic and return its records, with hex-encoded keys and payloads."""
    workspace = Workspace(spark)
    feed = _read_stream(spark, data_dir, FEED_FRAMES)
    topic = FolderTopic(workspace.path("topic"))
    job = ingest.feed_to_topic(
        feed,
        topic,
        _create_settings(spark),
        workspace.path("rejected"),
        workspace.path("progress"),
    )
    job.awaitTermination()
    return topic.read(spark).select("origin.seq", key_hex(), value_hex())


def stream_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job over the whole topic, quarantining corrupt records, and return the trade table."""
    table = create_scratch_table(spark)
    store.topic_to_table(
        _landed_topic(data_dir),
        table,
        _create_settings(spark),
        "earliest",
        "quarantine",
    ).awaitTermination()
    return table.read()


def stream_feed_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the frames and return the trade table (subscribed symbols only)."""
    workspace = Workspace(spark)
    table = create_scratch_table(spark)
    store.feed_to_table(
        _read_stream(spark, data_dir, FEED_FRAMES),
        WATCHLIST.path(data_dir),
        SYMBOL_LOOKUPS.path(data_dir),
        FolderTopic(workspace.path("topic")),
        table,
        _create_settings(spark),
        workspace.path("rejected"),
    ).awaitTermination()
    return table.read()


def stream_recover_from_corrupt_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job until it fails on a corrupt record, resume in quarantine mode, and count records by outcome."""
    topic = _landed_topic(data_dir)
    table = create_scratch_table(spark)
    settings = _create_settings(spark)
    stopped = False
    try:
        store.topic_to_table(
            topic, table, settings, "earliest", "stop", keep_receipts=True
        ).awaitTermination()
    except StreamingQueryException as error:
        if store.CorruptPayloadError.__name__ not in str(error):
            raise
        log.warning("a corrupt record stopped the job; resuming with quarantine")
        stopped = True
    store.topic_to_table(
        topic, table, settings, "earliest", "quarantine", keep_receipts=True
    ).awaitTermination()
    return store.account(table).withColumn("strict_run_stopped", F.lit(stopped))


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic from the earliest offset and return each record's key and decoded envelope."""
    output_path = Workspace(spark).path("replay")
    consume.replay(
        spark, _landed_topic(data_dir), output_path, _create_settings(spark)
    ).awaitTermination()
    return consume.read_replay(spark, output_path)


def topic_resume_from_commits(
    spark: SparkSession, data_dir: str, group: str = "trading_data"
) -> DataFrame:
    """Return the records a consumer group receives when it resumes from its committed offsets."""
    consumer = consume.ConsumerGroup(spark, group, Workspace(spark).table("deliveries"))
    delivered = consumer.catch_up(
        _landed_topic(data_dir), OFFSET_COMMITS.load(spark, data_dir)
    )
    return delivered.select(
        *RECORD_KEY,
        "started_from",
        "msg_type",
        F.array_size("msg_data").alias("n_trades")
    )


def stream_subscribed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the tick stream to validated watchlist symbols."""
    subscribed = symbols.filter_subscribed(
        _read_stream(spark, data_dir, RAW_TICKS),
        *load_watchlist_and_lookups(spark, data_dir)
    )
    return _run_append_stream(trades.rename(subscribed, *trades.ARRIVAL_ORDER))


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of the latest trade per symbol."""
    return _run_live_table(live.LatestPrices, _read_stream(spark, data_dir, RAW_TICKS))


def stream_approx_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that account for approximately 2% or more of a day's writes."""
    return _run_live_table(live.HotSymbols, _read_stream(spark, data_dir, RAW_TICKS))


def stream_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tick stream into one-minute candles."""
    return _run_live_table(live.MinuteCandles, _read_stream(spark, data_dir, RAW_TICKS))


def stream_sliding_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and VWAP over five-minute windows with a one-minute slide."""
    return _run_live_table(live.SlidingVolume, _read_stream(spark, data_dir, RAW_TICKS))


def stream_activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trades into bursts separated by gaps of over 30 seconds."""
    return _run_live_table(
        live.ActivityBursts, _read_stream(spark, data_dir, RAW_TICKS)
    )


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price jumps of over 2% between consecutive trades at most a minute apart."""
    return _run_live_table(
        live.PriceJumpAlerts, _read_stream(spark, data_dir, RAW_TICKS)
    )


def stream_drop_resent_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate frames that contain trades, returning each frame's first and last arrival and occurrence count."""
    distinct = _run_live_table(
        live.DistinctFrames, _read_stream(spark, data_dir, FEED_FRAMES)
    )
    return distinct.select("seq", "received_at", "last_seq", "n_copies")


def stream_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each received trade to the topic records that delivered it within a minute, and report the latency."""
    feed = _read_stream(spark, data_dir, FEED_FRAMES)
    topic = _landed_topic(data_dir).stream(spark, "earliest")
    return _run_live_table(
        live.DeliveryCheck, live.DeliveryCheck.sightings(feed, topic)
    ).drop("seen_at")
