"""Filter streaming trades by their session's subscriptions, across reconnects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapeworks.operators import symbols, trades
from tapeworks.operators.trades import ARRIVAL_ORDER, READABLE_NAMES
from tapeworks.sources import files
from tapeworks.sources.landed import SYMBOL_LOOKUPS, WATCHLIST
from tapeworks.sources.workspace import cached
from tapeworks.streaming.repeats import deduplicate_against_history
from tapeworks.streaming.runner import Batch, StreamSettings, start_foreach_batch

SUBSCRIBED_TRADES_SCHEMA = (
    "seq bigint, pos int, session_id bigint, received_at timestamp_ntz, symbol string, price float, "
    "trade_ms bigint, volume float"
)


def read_subscribed_trades(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUBSCRIBED_TRADES_SCHEMA).parquet(path)


def start_subscription_filter(
    ticks: DataFrame,
    watchlist_path: str,
    lookups_path: str,
    output_path: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Append each tick once to ``output_path`` if the session active on its arrival confirmed its symbol.

    The watchlist and lookups are reloaded for every batch, so a reconnect takes effect without a restart.
    Ticks carry no session ID, so a session's lookups must land no later than its ticks.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        lookups = SYMBOL_LOOKUPS.read(spark, lookups_path)
        new_ticks = deduplicate_against_history(
            batch_df,
            batch,
            ARRIVAL_ORDER,
            "seq",
            None,
            lambda: read_subscribed_trades(spark, output_path),
        )
        deduplicated = trades.deduplicate_ticks(
            new_ticks, "received_at", *READABLE_NAMES
        )
        with cached(symbols.with_session(deduplicated, lookups)) as session_ticks:
            session_lookups = lookups.filter(
                symbols.in_session_range(session_ticks, "session_id")
            )
            subscriptions = symbols.get_session_subscriptions(
                WATCHLIST.read(spark, watchlist_path), session_lookups
            )
            renamed = trades.rename(
                session_ticks, *ARRIVAL_ORDER, "session_id", "received_at"
            )
            files.append_idempotently(
                renamed.join(subscriptions, subscriptions.columns, "left_semi"),
                output_path,
                batch.label,
            )

    files.create_folder(ticks.sparkSession, output_path)
    return start_foreach_batch(ticks, write_batch, settings)
