"""Batch jobs that load, backfill, merge into and repair the trade table. Each is safe to rerun."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.times import now_millis
from tapeworks.jobs.retention import exclude_expired_keys
from tapeworks.operators import envelopes, frames, records, trades
from tapeworks.plans.sizing import bounded_tasks
from tapeworks.schemas import RECORD_KEY, TRADE_COLUMNS, TRADE_KEY
from tapeworks.sources.keyed_table import cluster_by_day
from tapeworks.sources.trade_table import TradeTable
from tapeworks.sources.workspace import cached, materialize, save


def load_export(export: DataFrame, table: TradeTable) -> TradeTable:
    """Create the table if it does not exist and upsert the exported rows."""
    table.create().upsert(export.select(*TRADE_COLUMNS))
    return table


def summarize_by_day(trades_df: DataFrame) -> DataFrame:
    """Compute summary statistics for a trade table by symbol and day."""
    condition = F.col("trading_condition")
    return trades_df.groupBy(
        "symbol", F.col("trade_ts").cast("date").alias("trade_date")
    ).agg(
        F.count("*").alias("n_rows"),
        F.min("trade_ts").alias("first_ts"),
        F.max("trade_ts").alias("last_ts"),
        F.max_by("price", "trade_ts").alias("last_price"),
        F.count_if(condition.isNull()).alias("n_null_condition"),
        F.count_if(condition == "").alias("n_empty_condition"),
    )


def backfill(archive: DataFrame, table: TradeTable) -> None:
    """Upsert the trades from an archive's valid frames, and write invalid frames to the rejected frames table."""
    table.rejected.create().upsert(frames.rejected(archive))
    table.create().upsert(
        trades.last_writes(
            envelopes.explode_trades(frames.parse_valid_frames(archive), "seq")
        )
    )


def compact_log(ticks: DataFrame, output_path: str) -> DataFrame:
    """Write and return the latest tick per key in a new directory, partitioned by day and sorted by symbol and time."""
    compacted = trades.compact(ticks)
    with bounded_tasks(compacted):
        cluster_by_day(compacted, "trade_ts", TRADE_KEY).write.partitionBy(
            "day"
        ).parquet(output_path)
    return (
        ticks.sparkSession.read.schema(compacted.schema)
        .parquet(output_path)
        .select(*compacted.columns)
    )


def merge_with_changes(
    ticks: DataFrame, table: TradeTable, change_feed_path: str
) -> DataFrame:
    """Merge ticks into the table and return the changes, excluding no-op writes.

    Changes are first written to a new subdirectory of ``change_feed_path`` and applied from there. This gives
    at-least-once delivery: downstream readers may see a change twice after a failure, but never miss one.
    """
    existing = table.create().read(table.near(trades.table_writes(ticks)))
    pending_changes = trades.changes(trades.last_writes(ticks), existing)
    with bounded_tasks(pending_changes):
        changes = save(pending_changes, f"{change_feed_path}/merged_ms={now_millis()}")
    column_renames = {
        "new_price": "price",
        "new_volume": "volume",
        "new_condition": "trading_condition",
    }
    table.upsert(changes.withColumnsRenamed(column_renames))
    return changes


def repair(topic_records: DataFrame, table: TradeTable) -> DataFrame:
    """Insert and return the topic's trades whose keys are neither stored nor expired. Existing rows are unchanged."""
    decoded = records.decode(
        records.select_payloads(topic_records, "msg_timestamp", "msg_key")
    )
    with cached(records.nullify_decodable_payloads(decoded)) as replayed:
        table.quarantine.create().upsert_copies(replayed.filter(~F.col("is_decodable")))
        record_trades = envelopes.explode_trades(replayed, *RECORD_KEY, "msg_timestamp")
        existing = table.create().writes(
            table.near(records.to_table_writes(record_trades))
        )
        unmatched = records.last_writes(record_trades).join(
            existing, list(TRADE_KEY), "left_anti"
        )
        missing = materialize(exclude_expired_keys(unmatched, table))
    table.upsert(missing)
    return missing.select(*TRADE_COLUMNS)
