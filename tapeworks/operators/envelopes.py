"""Convert envelopes to topic records and flattened trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.frames import envelope_rejection_reason
from tapeworks.functions.payloads import encode_payload


def _progress_columns() -> list[Column]:
    return [
        F.get("msg_data", 0)["s"].alias("lead_symbol"),
        F.array_size("msg_data").alias("n_trades"),
    ]


def filter_nonempty(envelopes: DataFrame) -> DataFrame:
    """Return the envelopes with at least one trade."""
    return envelopes.filter(F.array_size("msg_data") > 0)


def select_lead_symbols(envelopes: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols``, the first symbol and the trade count of each non-empty envelope."""
    return filter_nonempty(envelopes).select(*keep_cols, *_progress_columns())


def explode_trades(envelopes: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per trade with ``keep_cols``, zero-based ``pos``, ``c``, ``s``, ``p``, ``t`` and ``v``."""
    exploded = envelopes.select(
        *keep_cols, F.posexplode("msg_data").alias("pos", "_trade")
    )
    return exploded.select("*", "_trade.*").drop("_trade")


def validate_envelopes(envelopes: DataFrame) -> DataFrame:
    """Validate parsed envelopes against the wire format, adding a rejection ``reason`` (null if valid)."""
    return envelopes.withColumn(
        "reason", envelope_rejection_reason(F.col("msg_data"), F.col("msg_type"))
    )


def encode_records(envelopes: DataFrame) -> DataFrame:
    """Encode valid envelopes as unkeyed records. Requires ``seq``, ``session_id`` and ``received_at``.

    The offset is the arrival sequence number, so republishing an envelope yields a duplicate at the same offset.
    """
    return envelopes.select(
        F.col("seq").alias("msg_offset"),
        F.lit(0).cast("bigint").alias("msg_partition"),
        F.lit(None).cast("binary").alias("msg_key"),
        encode_payload(F.col("msg_data"), F.col("msg_type")).alias("msg_value"),
        F.col("received_at").alias("msg_timestamp"),
        F.struct("seq", "session_id", *_progress_columns()).alias("origin"),
    )
