"""Decode topic records into envelopes and trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.payloads import decode_payload, encode_payload
from tapeworks.functions.times import to_millis
from tapeworks.operators import trades
from tapeworks.operators.envelopes import explode_trades
from tapeworks.plans.latest import latest_per_key
from tapeworks.schemas import RECORD_KEY, RECORD_ORDER, TRADE_KEY


def key_hex() -> Column:
    """Hex-encode the record key for display, since keys may be arbitrary bytes."""
    return F.hex("msg_key").alias("key_hex")


def value_hex() -> Column:
    return F.hex("msg_value").alias("value_hex")


def select_payloads(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Select each record's partition, offset, ``keep_cols`` and value."""
    return records.select(*RECORD_KEY, *keep_cols, "msg_value")


def deduplicate_payloads(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Deduplicate the output of ``select_payloads``. Rows with the same partition and offset are duplicates."""
    return select_payloads(records, *keep_cols).distinct()


def decode(records: DataFrame) -> DataFrame:
    """Add ``is_decodable``, ``msg_type`` and ``msg_data``; the last two are null for undecodable values."""
    decoded = records.withColumn("_envelope", decode_payload(F.col("msg_value")))
    is_decodable = F.col("_envelope").isNotNull().alias("is_decodable")
    return decoded.select(*records.columns, is_decodable, "_envelope.*")


def nullify_decodable_payloads(decoded: DataFrame) -> DataFrame:
    """Keep the raw value only for undecodable records, halving the data to cache or write."""
    return decoded.withColumn(
        "msg_value", F.when(~F.col("is_decodable"), F.col("msg_value"))
    )


def decode_trades(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode decodable records into trades, each with its record's partition, offset and ``keep_cols``."""
    return explode_trades(decode(records), *RECORD_KEY, *keep_cols)


def to_table_writes(decoded_trades: DataFrame) -> DataFrame:
    """Map storable trades to the table schema, with record time, partition, offset and position for ordering."""
    return trades.normalize(
        trades.filter_storable(decoded_trades),
        to_millis("msg_timestamp").alias("sent_ms"),
        F.col("msg_partition").alias("source_partition"),
        F.col("msg_offset").alias("seq"),
        "pos",
    )


def last_writes(decoded_trades: DataFrame) -> DataFrame:
    """Return the latest write per symbol and millisecond by record order, as if upserted into an empty table."""
    return latest_per_key(to_table_writes(decoded_trades), TRADE_KEY, RECORD_ORDER)


def split_by_symbol(records: DataFrame) -> DataFrame:
    """Split each record into one keyed payload per symbol, preserving trade order.

    ``part`` is the payload's zero-based index within its record. The split is row-local and needs no shuffle.
    """
    trades_by_symbol = F.transform(
        F.array_distinct("msg_data.s"),
        lambda symbol: F.filter("msg_data", lambda trade: trade["s"] == symbol),
    )
    exploded = decode(records).select(
        *RECORD_KEY,
        "msg_timestamp",
        "msg_type",
        F.posexplode(trades_by_symbol).alias("part", "trades"),
    )
    return exploded.select(
        *RECORD_KEY,
        "part",
        "msg_timestamp",
        F.get("trades", 0)["s"].cast("binary").alias("msg_key"),
        encode_payload(F.col("trades"), F.col("msg_type")).alias("msg_value"),
        F.array_size("trades").alias("n_trades"),
    )
