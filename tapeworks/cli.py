"""Run the jobs and queries that ingest, store and analyse market trades."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tapeworks.catalog import discover_queries
from tapeworks.jobs import daily_candles, retention, tables, topics
from tapeworks.jobs.subscribe import subscribe
from tapeworks.operators import symbols
from tapeworks.session import session_builder
from tapeworks.sources import landed
from tapeworks.sources.keyed_table import TableRef
from tapeworks.sources.mirrors import ConnectorMirror, ServingTable
from tapeworks.sources.topics import Topic, open_topic
from tapeworks.sources.trade_table import TradeTable
from tapeworks.streaming import consume, ingest, live, store, subscriptions
from tapeworks.streaming.runner import RetryPolicy, StreamSettings, start_append_stream

Arguments = argparse.Namespace
Option = tuple[str, dict]

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], None], Sequence[Option]]
] = {}

_LIVE_TICK_TABLES = {
    "latest-prices": live.LatestPrices,
    "hot-symbols": live.HotSymbols,
    "minute-candles": live.MinuteCandles,
    "sliding-volume": live.SlidingVolume,
    "bursts": live.ActivityBursts,
    "jump-alerts": live.PriceJumpAlerts,
}


def _required(flag: str, description: str, **kwargs) -> Option:
    return flag, {"help": description, "required": True, **kwargs}


def _optional(flag: str, description: str, **kwargs) -> Option:
    return flag, {"help": description, **kwargs}


def _key_value_option(flag: str, description: str) -> Option:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    return _optional(
        flag,
        description,
        action="append",
        default=[],
        type=parse_key_value,
        metavar="KEY=VALUE",
    )


_FRAMES = _required("--frames", "landed JSON frames")
_TICKS = _required("--ticks", "landed flat trades")
_REJECTED = _required("--rejected", "folder for what is refused, with the reason")
_OUTPUT = _optional(
    "--output",
    "new Parquet folder for the result; without it the first rows are printed",
)
_SYMBOLS = (
    _required("--watchlist", "the symbols to subscribe to"),
    _required("--lookups", "the symbol search log"),
)
_TOPIC = (
    _required("--topic", "a folder, or kafka://host:port/name"),
    _key_value_option("--kafka-option", "an option for the Kafka connector"),
)
_TABLE = (
    _required("--table", "the table's location"),
    _optional("--namespace", "the table's namespace in the catalog", default="market"),
    _optional(
        "--name",
        "the table's name in the catalog; by default the last part of its location",
    ),
)
_TRADE_TABLE = (
    *_TABLE,
    _optional(
        "--serving-table", "the location of a second table to keep equal to this one"
    ),
    _optional(
        "--serving-namespace",
        "that table's namespace in the catalog",
        default="serving",
    ),
    _optional(
        "--mirror-format",
        "or else a Spark connector for a store to keep equal to this table",
    ),
    _key_value_option("--mirror-option", "an option for that connector"),
)
_FILES_PER_BATCH = _optional(
    "--files-per-batch", "the most input files in a micro-batch", type=int
)
_STREAM = (
    _required("--checkpoint", "durable folder for the job's progress"),
    _optional(
        "--interval",
        "keep running with this trigger, such as '5 seconds'; else catch up and end",
    ),
    _FILES_PER_BATCH,
    _optional(
        "--attempts", "tries per batch write", type=int, default=RetryPolicy.attempts
    ),
    _optional(
        "--retry-wait",
        "seconds between tries",
        type=float,
        default=RetryPolicy.wait_seconds,
    ),
)
_LIVE = (
    *_TABLE,
    *_STREAM,
    _optional(
        "--compact",
        "compact the table and its history after catching up",
        action="store_true",
    ),
)


def _command(name: str, *options: Option):
    def register(handler):
        _COMMANDS[name] = handler, options
        return handler

    return register


def _open_topic(args: Arguments) -> Topic:
    return open_topic(args.topic, dict(args.kafka_option))


def _basename(location: str) -> str:
    return location.rstrip("/").rpartition("/")[2]


def _table_ref(args: Arguments) -> TableRef:
    return TableRef(args.table, args.namespace, args.name or _basename(args.table))


def _trade_table(spark: SparkSession, args: Arguments) -> TradeTable:
    if args.serving_table and args.mirror_format:
        raise SystemExit("give either --serving-table or --mirror-format")
    if args.serving_table:
        serving_ref = TableRef(
            args.serving_table, args.serving_namespace, _basename(args.serving_table)
        )
        return TradeTable(spark, _table_ref(args), ServingTable(spark, serving_ref))
    mirror = (
        ConnectorMirror(args.mirror_format, dict(args.mirror_option))
        if args.mirror_format
        else None
    )
    return TradeTable(spark, _table_ref(args), mirror)


def _stream_settings(args: Arguments) -> StreamSettings:
    retry_policy = RetryPolicy(args.attempts, args.retry_wait)
    return StreamSettings(
        args.checkpoint, args.interval, args.files_per_batch, retry_policy
    )


def _frame_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return landed.FEED_FRAMES.stream(spark, args.frames, args.files_per_batch)


def _tick_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return landed.RAW_TICKS.stream(spark, args.ticks, args.files_per_batch)


def _watchlist_and_lookups(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    return landed.WATCHLIST.read(spark, args.watchlist), landed.SYMBOL_LOOKUPS.read(
        spark, args.lookups
    )


def _maintain_live_table(
    table: live.LiveTable, stream: DataFrame, args: Arguments
) -> None:
    table.start(stream, _stream_settings(args)).awaitTermination()
    if args.compact:
        table.compact()


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)


def _print_retired_folders(table: TradeTable) -> None:
    print(*table.retired_folders(), sep="\n")


@_command(
    "subscribe",
    *_SYMBOLS,
    _required("--output", "new folder for the messages and the report"),
)
def _subscribe(spark: SparkSession, args: Arguments) -> None:
    """Validate the watchlist for each connection and write its subscribe messages."""
    subscribe(*_watchlist_and_lookups(spark, args), args.output)


@_command(
    "ingest",
    _FRAMES,
    *_TOPIC,
    _REJECTED,
    _optional("--progress", "folder for the first symbol of each published envelope"),
    _optional(
        "--first-token-only",
        "ignore what follows white space in a frame",
        action="store_true",
    ),
    *_STREAM,
)
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Stream JSON frames into a topic as binary payloads."""
    ingest.feed_to_topic(
        _frame_stream(spark, args),
        _open_topic(args),
        _stream_settings(args),
        args.rejected,
        args.progress,
        args.first_token_only,
    ).awaitTermination()


@_command(
    "store",
    *_TOPIC,
    *_TRADE_TABLE,
    _optional(
        "--start",
        "where the first run starts",
        choices=["latest", "earliest"],
        default="latest",
    ),
    _optional(
        "--on-corrupt",
        "what a corrupt payload does",
        choices=["stop", "quarantine"],
        default="stop",
    ),
    _optional("--receipts", "record what became of every record", action="store_true"),
    *_STREAM,
)
def _store(spark: SparkSession, args: Arguments) -> None:
    """Stream a topic's trades into the trade table."""
    store.topic_to_table(
        _open_topic(args),
        _trade_table(spark, args),
        _stream_settings(args),
        args.start,
        args.on_corrupt,
        args.receipts,
    ).awaitTermination()


@_command("run", _FRAMES, *_SYMBOLS, *_TOPIC, *_TRADE_TABLE, _REJECTED, *_STREAM)
def _run(spark: SparkSession, args: Arguments) -> None:
    """Run the full pipeline: ingest frames and store the trades of validated symbols."""
    table = _trade_table(spark, args)
    settings = _stream_settings(args)
    store.feed_to_table(
        _frame_stream(spark, args),
        args.watchlist,
        args.lookups,
        _open_topic(args),
        table,
        settings,
        args.rejected,
    ).awaitTermination()


@_command(
    "replay",
    *_TOPIC,
    _optional("--output", "'console' or a folder", default=consume.CONSOLE),
    *_STREAM,
)
def _replay(spark: SparkSession, args: Arguments) -> None:
    """Replay a topic's keys and envelopes from the earliest offset."""
    consume.replay(
        spark, _open_topic(args), args.output, _stream_settings(args)
    ).awaitTermination()


@_command(
    "consume",
    _required("--group", "the consumer group's name"),
    _optional(
        "--commits", "landed offset commits, from which the group's first run starts"
    ),
    *_TOPIC,
    *_TABLE,
    _optional(
        "--follow",
        "keep running, and look for records this often",
        nargs="?",
        const="1 second",
    ),
    _FILES_PER_BATCH,
)
def _consume(spark: SparkSession, args: Arguments) -> None:
    """Write a consumer group's unread records to a table, committing offsets after every batch."""
    commits = landed.OFFSET_COMMITS.read(spark, args.commits) if args.commits else None
    group = consume.ConsumerGroup(spark, args.group, _table_ref(args))
    group.follow(
        _open_topic(args), commits, args.follow, args.files_per_batch
    ).awaitTermination()


@_command(
    "filter-ticks",
    _TICKS,
    *_SYMBOLS,
    _required("--output", "folder to append to"),
    _optional(
        "--per-session",
        "validate again on every reconnect, not only at the start",
        action="store_true",
    ),
    *_STREAM,
)
def _filter_ticks(spark: SparkSession, args: Arguments) -> None:
    """Filter the tick stream to validated watchlist symbols."""
    ticks = _tick_stream(spark, args)
    settings = _stream_settings(args)
    if args.per_session:
        subscriptions.start_subscription_filter(
            ticks, args.watchlist, args.lookups, args.output, settings
        ).awaitTermination()
    else:
        subscribed_ticks = symbols.filter_subscribed(
            ticks, *_watchlist_and_lookups(spark, args)
        )
        start_append_stream(subscribed_ticks, args.output, settings).awaitTermination()


@_command("store-ticks", _TICKS, *_TRADE_TABLE, *_STREAM)
def _store_ticks(spark: SparkSession, args: Arguments) -> None:
    """Stream ticks into the trade table without dropping late data."""
    store.ticks_to_table(
        _tick_stream(spark, args), _trade_table(spark, args), _stream_settings(args)
    ).awaitTermination()


@_command(
    "live",
    _optional("kind", "the table to keep", choices=[*_LIVE_TICK_TABLES]),
    _TICKS,
    *_LIVE,
)
def _live(spark: SparkSession, args: Arguments) -> None:
    """Maintain a live table of prices, hot symbols, candles, volume, bursts or alerts from a tick stream."""
    _maintain_live_table(
        _LIVE_TICK_TABLES[args.kind](spark, _table_ref(args)),
        _tick_stream(spark, args),
        args,
    )


@_command("drop-resent", _FRAMES, *_LIVE)
def _deduplicate_frames(spark: SparkSession, args: Arguments) -> None:
    """Maintain a table of deduplicated feed frames."""
    _maintain_live_table(
        live.DistinctFrames(spark, _table_ref(args)), _frame_stream(spark, args), args
    )


@_command("check-delivery", _FRAMES, *_TOPIC, *_LIVE)
def _check_delivery(spark: SparkSession, args: Arguments) -> None:
    """Maintain a table that tracks whether each received trade reached the topic within a minute."""
    published = _open_topic(args).stream(spark, "earliest", args.files_per_batch)
    check = live.DeliveryCheck(spark, _table_ref(args))
    _maintain_live_table(
        check, check.sightings(_frame_stream(spark, args), published), args
    )


@_command(
    "publish", _required("--envelopes", "landed parsed envelopes"), *_TOPIC, _REJECTED
)
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Encode parsed envelopes and publish them in one batch."""
    topics.publish_envelopes(
        landed.PARSED_ENVELOPES.read(spark, args.envelopes),
        _open_topic(args),
        args.rejected,
    )


@_command(
    "rekey",
    *_TOPIC,
    _required("--target", "the new topic"),
    _optional(
        "--partitions",
        "its number of partitions, if it is a folder",
        type=int,
        default=6,
    ),
)
def _rekey(spark: SparkSession, args: Arguments) -> None:
    """Republish a topic with its records split and keyed by symbol."""
    target = open_topic(args.target, dict(args.kafka_option))
    topics.rekey_by_symbol(_open_topic(args).read(spark), target, args.partitions)


@_command(
    "load",
    _required("--export", "landed rows in the table's five columns"),
    *_TRADE_TABLE,
)
def _load(spark: SparkSession, args: Arguments) -> None:
    """Create the trade table if it does not exist and load an export into it."""
    tables.load_export(
        landed.STORED_TRADES.read(spark, args.export), _trade_table(spark, args)
    )


@_command("backfill", _FRAMES, *_TRADE_TABLE)
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Merge an archive of frames into the trade table."""
    tables.backfill(
        landed.FEED_FRAMES.read(spark, args.frames), _trade_table(spark, args)
    )


@_command(
    "merge",
    _TICKS,
    *_TRADE_TABLE,
    _required("--changes", "folder for the lists of changes"),
)
def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge ticks into the trade table and write a change log."""
    tables.merge_with_changes(
        landed.RAW_TICKS.read(spark, args.ticks),
        _trade_table(spark, args),
        args.changes,
    )


@_command("repair", *_TOPIC, *_TRADE_TABLE)
def _repair(spark: SparkSession, args: Arguments) -> None:
    """Insert trades that are in the topic but missing from the trade table."""
    tables.repair(_open_topic(args).read(spark), _trade_table(spark, args))


@_command(
    "daily-candles",
    *_TRADE_TABLE,
    _optional("--ticks", "merge these and refresh only what they touch"),
)
def _daily_candles(spark: SparkSession, args: Arguments) -> None:
    """Build or incrementally refresh the trade table's daily candles."""
    if args.ticks:
        daily_candles.merge_and_refresh(
            landed.RAW_TICKS.read(spark, args.ticks), _trade_table(spark, args)
        )
    else:
        daily_candles.build(_trade_table(spark, args))


@_command(
    "expire",
    *_TRADE_TABLE,
    _required("--cutoff", "the oldest UTC time to keep", type=datetime.fromisoformat),
)
def _expire(spark: SparkSession, args: Arguments) -> None:
    """Replace expired trades with hourly rollups and print the obsolete folders."""
    table = _trade_table(spark, args)
    retention.expire(table, args.cutoff)
    _print_retired_folders(table)


@_command(
    "compact",
    *_TABLE,
    _optional(
        "--first-day",
        "the first day to rewrite",
        type=date.fromisoformat,
        default=date.min,
    ),
    _optional(
        "--last-day",
        "the last day to rewrite",
        type=date.fromisoformat,
        default=date.max,
    ),
)
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a date range of the trade table, dropping superseded rows, and print the obsolete folders."""
    table = TradeTable(spark, _table_ref(args)).create()
    table.compact(args.first_day, args.last_day)
    _print_retired_folders(table)


@_command(
    "range",
    *_TABLE,
    _required("--symbol", "the symbol to read"),
    _required(
        "--start", "the first time to include, in UTC", type=datetime.fromisoformat
    ),
    _required(
        "--end", "the first time to leave out, in UTC", type=datetime.fromisoformat
    ),
    _OUTPUT,
)
def _range(spark: SparkSession, args: Arguments) -> None:
    """Read one symbol's trades for a time range, ordered by timestamp."""
    table = TradeTable(spark, _table_ref(args)).create()
    _write_or_show(
        table.read_range(args.symbol, args.start, args.end).orderBy("trade_ts"), args
    )


@_command(
    "query",
    _optional(
        "name",
        "one of the queries listed below",
        choices=sorted(discover_queries()),
        metavar="NAME",
    ),
    _required("--data-dir", "a folder with the landed tables as <name>.parquet"),
    _key_value_option("--param", "a parameter of the query"),
    _OUTPUT,
)
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named report, analytics query or model."""
    query = discover_queries()[args.name]
    param_types = {
        name: param.annotation
        for name, param in [*inspect.signature(query).parameters.items()][2:]
    }
    if unknown_params := dict(args.param).keys() - param_types.keys():
        raise SystemExit(
            f"{args.name} has no parameter {sorted(unknown_params)}; it takes {sorted(param_types)}"
        )
    params = {
        name: getattr(param_types[name], "fromisoformat", param_types[name])(text)
        for name, text in args.param
    }
    _write_or_show(query(spark, args.data_dir, **params), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapeworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    summaries = (
        f"  {name}\n      {query.__doc__}"
        for name, query in sorted(discover_queries().items())
    )
    subparsers.choices["query"].epilog = "\n".join(["queries:", *summaries])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster configuration comes from ``spark-submit`` or Spark's defaults."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tapeworks").setLevel(logging.INFO)
    args.run(session_builder(f"tapeworks {args.command}").getOrCreate(), args)
