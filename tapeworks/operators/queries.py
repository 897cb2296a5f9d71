"""Queries that run each frame-to-table transformation over the landed tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.functions.times import from_millis
from tapeworks.operators import envelopes, frames, history, records, symbols, trades
from tapeworks.operators.trades import ARRIVAL_ORDER
from tapeworks.schemas import RECORD_KEY, TRADE_COLUMNS
from tapeworks.sources.landed import (
    FEED_FRAMES,
    PARSED_ENVELOPES,
    RAW_TICKS,
    STORED_TRADES,
    SYMBOL_LOOKUPS,
    TOPIC_RECORDS,
    WATCHLIST,
)


def load_watchlist_and_lookups(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return WATCHLIST.load(spark, data_dir), SYMBOL_LOOKUPS.load(spark, data_dir)


def frames_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trade table from scratch using all landed frames."""
    ticks = envelopes.explode_trades(
        frames.parse_valid_frames(FEED_FRAMES.load(spark, data_dir)), "seq"
    )
    return trades.last_writes(ticks).select(*TRADE_COLUMNS)


def validate_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's validation result, with the rejection reason if invalid."""
    validated = frames.validate(FEED_FRAMES.load(spark, data_dir))
    return validated.select("seq", F.col("reason").isNull().alias("is_valid"), "reason")


def parse_first_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how parsing only the first token affects each frame's validity."""
    return frames.compare_first_token(FEED_FRAMES.load(spark, data_dir))


def envelope_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each valid frame's message type and trades, dropping other JSON fields."""
    return frames.parse_valid_frames(FEED_FRAMES.load(spark, data_dir)).select(
        "seq", "msg_type", "msg_data"
    )


def nonempty_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the envelopes of valid frames that contain at least one trade."""
    return envelopes.filter_nonempty(envelope_project(spark, data_dir))


def lead_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first symbol and trade count of each non-empty parsed envelope."""
    return envelopes.select_lead_symbols(PARSED_ENVELOPES.load(spark, data_dir), "seq")


def lead_symbol_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ingest job's progress log: the first symbol of each valid frame with trades."""
    return envelopes.select_lead_symbols(
        frames.parse_valid_frames(FEED_FRAMES.load(spark, data_dir)),
        "seq",
        "received_at",
    )


def explode_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode parsed envelopes into one row per trade, with the trade's fields as columns."""
    return envelopes.explode_trades(PARSED_ENVELOPES.load(spark, data_dir), "seq")


def narrow_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parsed trade's price and volume before and after casting to the wire format's float32."""
    float32_cols = {
        "price": F.col("p").cast("float"),
        "volume": F.col("v").cast("float"),
    }
    return (
        explode_trades(spark, data_dir)
        .select(*ARRIVAL_ORDER, "p", "v")
        .withColumns(float32_cols)
    )


def payload_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate topic records and select their partition, offset and hex-encoded value."""
    deduplicated = records.deduplicate_payloads(TOPIC_RECORDS.load(spark, data_dir))
    return deduplicated.select(*RECORD_KEY, records.value_hex())


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the envelope of each decodable topic record."""
    decoded = records.decode(
        records.deduplicate_payloads(TOPIC_RECORDS.load(spark, data_dir))
    )
    return decoded.filter("is_decodable").select(*RECORD_KEY, "msg_type", "msg_data")


def expand_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the topic's nested envelopes into one row per trade."""
    return records.decode_trades(
        records.deduplicate_payloads(TOPIC_RECORDS.load(spark, data_dir))
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks with descriptive column names and without condition codes."""
    return trades.rename(RAW_TICKS.load(spark, data_dir), *ARRIVAL_ORDER)


def join_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each tick's condition codes into the comma-separated string stored in the table."""
    return RAW_TICKS.load(spark, data_dir).select(
        *ARRIVAL_ORDER, trades.join_conditions("c").alias("trading_condition")
    )


def millis_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each tick's epoch milliseconds to an exact timestamp, or null if out of range."""
    return RAW_TICKS.load(spark, data_dir).select(
        *ARRIVAL_ORDER, "t", from_millis("t").alias("trade_ts")
    )


def normalize_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every tick to the trade table schema."""
    return trades.normalize(RAW_TICKS.load(spark, data_dir))


def upsert_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks by symbol and millisecond, keeping the latest arrival."""
    return trades.last_writes(RAW_TICKS.load(spark, data_dir)).select(*TRADE_COLUMNS)


def table_as_of_arrival(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 3, 7, 18)
) -> DataFrame:
    """Return the trade table snapshot at ``as_of``, excluding later arrivals and amendments."""
    return history.as_of_arrival(RAW_TICKS.load(spark, data_dir), as_of)


def symbol_time_range(
    spark: SparkSession,
    data_dir: str,
    symbol: str = "KORVQ:QKYQDQUM",
    start: datetime = datetime(2025, 3, 5, 12),
    end: datetime = datetime(2025, 3, 12, 12),
) -> DataFrame:
    """Return one symbol's stored trades in a time range, numbered in time order."""
    return trades.get_trades_in_range(
        STORED_TRADES.load(spark, data_dir), symbol, start, end
    )


def validate_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist symbol's current status: valid, invalid or unknown."""
    status = symbols.get_current_status(*load_watchlist_and_lookups(spark, data_dir))
    return status.select("symbol", "is_valid", "lookup_id", "looked_up_at")


def invalid_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watchlist symbols currently ineligible for subscription, with the cause and last valid time."""
    return symbols.get_unsubscribed_symbols(
        *load_watchlist_and_lookups(spark, data_dir)
    )


def subscribe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subscribe message for each symbol currently eligible for subscription."""
    valid_symbols = symbols.subscribed(*load_watchlist_and_lookups(spark, data_dir))
    return valid_symbols.withColumn(
        "message", symbols.build_subscribe_message(F.col("symbol"))
    )


def subscribed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks for symbols currently eligible for subscription."""
    subscribed_ticks = symbols.filter_subscribed(
        RAW_TICKS.load(spark, data_dir), *load_watchlist_and_lookups(spark, data_dir)
    )
    return trades.rename(subscribed_ticks, *ARRIVAL_ORDER)


def symbol_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each symbol was valid or invalid according to the symbol search."""
    return symbols.get_status_periods(SYMBOL_LOOKUPS.load(spark, data_dir))
