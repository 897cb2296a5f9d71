"""Spark DDL schemas for trades at each stage from the feed to the table.

In the wire format, a trade has ``c`` (condition codes), ``s`` (symbol), ``p`` (price), ``t`` (epoch milliseconds)
and ``v`` (volume). An envelope contains an array of trades, ``msg_data``, and a string, ``msg_type``.
Timestamps are timezone-naive UTC with millisecond precision.
"""

WIRE_TRADES = "array<struct<c:array<string>,s:string,p:float,t:bigint,v:float>>"
PARSED_TRADES = "array<struct<c:array<string>,s:string,p:double,t:bigint,v:double>>"
ENVELOPE = f"struct<msg_type:string,msg_data:{WIRE_TRADES}>"

# Record header added by the ingest job. Records from other producers do not have it.
ORIGIN = "struct<seq:bigint,session_id:bigint,lead_symbol:string,n_trades:int>"

FEED_FRAMES = "seq bigint, session_id bigint, received_at timestamp_ntz, frame string"
PARSED_ENVELOPES = f"seq bigint, msg_data {PARSED_TRADES}, msg_type string"
TOPIC_RECORDS = (
    "msg_offset bigint, msg_partition bigint, topic string, msg_key binary, msg_value binary, "
    f"msg_timestamp timestamp_ntz, timestamp_type int, origin {ORIGIN}"
)
OFFSET_COMMITS = (
    "commit_id bigint, group_name string, msg_partition bigint, next_offset bigint, "
    "committed_at timestamp_ntz"
)
RAW_TICKS = "seq bigint, pos int, received_at timestamp_ntz, c array<string>, s string, p float, t bigint, v float"
STORED_TRADES = "symbol string, price float, trade_ts timestamp_ntz, volume float, trading_condition string"
RANGE_REQUESTS = (
    "request_id bigint, symbol string, from_ts timestamp_ntz, to_ts timestamp_ntz"
)
SYMBOL_LOOKUPS = (
    "lookup_id bigint, session_id bigint, looked_up_at timestamp_ntz, query_text string, "
    "candidates array<struct<symbol:string,description:string>>"
)
WATCHLIST = "symbol string"

TRADE_COLUMNS = ("symbol", "price", "trade_ts", "volume", "trading_condition")
TRADE_KEY = ("symbol", "trade_ts")
RECORD_KEY = ("msg_partition", "msg_offset")

# Ordering columns for writes to the same trade key. `version` is the table version claimed by the writing job, so
# the later job wins. Ties within a version are broken by topic record timestamp, then by position in the source.
RECORD_ORDER = ("sent_ms", "source_partition", "seq", "pos")
WRITE_ORDER = ("version", *RECORD_ORDER)
