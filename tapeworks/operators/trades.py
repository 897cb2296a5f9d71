"""Convert flattened wire-format trades ("ticks") to table rows and define their upsert semantics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.times import (
    floor_to,
    from_millis,
    is_storable,
    timestamp_literal,
    to_millis,
)
from tapeworks.plans.latest import latest_per_key
from tapeworks.plans.sliced import TIME_SLICE, SlicedOrder, running_count
from tapeworks.schemas import TRADE_COLUMNS, TRADE_KEY

ARRIVAL_ORDER = ("seq", "pos")
READABLE_NAMES = {"s": "symbol", "p": "price", "t": "trade_ms", "v": "volume"}


def join_conditions(codes: Column | str) -> Column:
    """Join the non-null condition codes with commas. Return null for a null array and '' if it has no codes."""
    return F.array_join(codes, ",")


def rename(ticks: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and the wire fields renamed to ``symbol``, ``price``, ``trade_ms`` and ``volume``."""
    return ticks.select(*keep_cols, *READABLE_NAMES).withColumnsRenamed(READABLE_NAMES)


def normalize(ticks: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Map ticks to the trade table schema, followed by ``keep_cols``. ``trade_ts`` is null if out of range."""
    return ticks.select(
        F.col("s").alias("symbol"),
        F.col("p").alias("price"),
        from_millis("t").alias("trade_ts"),
        F.col("v").alias("volume"),
        join_conditions("c").alias("trading_condition"),
        *keep_cols,
    )


def filter_storable(ticks: DataFrame) -> DataFrame:
    """Return the ticks with timestamps in the years 1 to 9999."""
    return ticks.filter(is_storable("t"))


def table_writes(ticks: DataFrame) -> DataFrame:
    """Map storable ticks to the trade table schema, keeping the arrival order columns."""
    return normalize(filter_storable(ticks), *ARRIVAL_ORDER)


def last_writes(ticks: DataFrame) -> DataFrame:
    """Return the latest write per symbol and millisecond by arrival order, as if upserted into an empty table."""
    return latest_per_key(table_writes(ticks), TRADE_KEY, ARRIVAL_ORDER)


def deduplicate_ticks(ticks: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Select ``seq``, ``pos`` and ``keep_cols``, dropping duplicates caused by batch retries."""
    projected = ticks.select(*ARRIVAL_ORDER, *keep_cols)
    # Including string columns in the key keeps this a hash aggregation; including floats would normalize -0.0.
    return projected.dropDuplicates(
        [name for name, dtype in projected.dtypes if dtype != "float"]
    )


def compact(ticks: DataFrame) -> DataFrame:
    """Return the same rows as ``last_writes``, plus ``n_writes``, the number of distinct writes per key."""
    value_cols = ("price", "volume", "trading_condition")
    return (
        deduplicate_ticks(table_writes(ticks), *TRADE_COLUMNS)
        .groupBy("trade_ts", "symbol")
        .agg(
            F.max(F.struct(*ARRIVAL_ORDER, *value_cols)).alias("last"),
            F.count("*").alias("n_writes"),
        )
        .select(*TRADE_KEY, "last.*", "n_writes")
        .select(*TRADE_COLUMNS, *ARRIVAL_ORDER, "n_writes")
    )


def join_new_and_old(
    new_trades: DataFrame, old_trades: DataFrame, how: str
) -> DataFrame:
    """Join on the trade key, with each side's values in a ``new`` or ``old`` struct (null if that side has no row).

    Struct comparison gives the intended equality: null equals null, NaN equals NaN, and 0.0 equals -0.0.
    """
    value_struct = F.struct(
        "price", "volume", F.col("trading_condition").alias("condition")
    )
    return new_trades.select(*TRADE_KEY, value_struct.alias("new")).join(
        old_trades.select(*TRADE_KEY, value_struct.alias("old")), list(TRADE_KEY), how
    )


def changes(new_trades: DataFrame, stored_trades: DataFrame) -> DataFrame:
    """Return the inserts and updates an upsert would make, with old and new values, excluding no-op updates."""
    changed_rows = join_new_and_old(new_trades, stored_trades, "left").filter(
        ~F.col("new").eqNullSafe(F.col("old"))
    )
    return changed_rows.select(
        *TRADE_KEY,
        F.when(F.col("old").isNull(), "insert")
        .otherwise("update")
        .alias("change_type"),
        *(
            F.col(side)[field].alias(f"{side}_{field}")
            for side in ("old", "new")
            for field in ("price", "volume", "condition")
        ),
    )


def get_trades_in_range(
    trades: DataFrame, symbol: str, start: datetime, end: datetime
) -> DataFrame:
    """Return one symbol's keyed trades in ``[start, end)``, sorted by time and numbered by ``row_no``."""
    trades_in_range = trades.filter(
        (F.col("symbol") == symbol)
        & (F.col("trade_ts") >= timestamp_literal(start))
        & (F.col("trade_ts") < timestamp_literal(end))
    )
    by_time = SlicedOrder(
        ["symbol"], ["trade_ts"], floor_to(to_millis("trade_ts"), TIME_SLICE)
    )
    return by_time.running(trades_in_range, row_no=running_count()).orderBy("trade_ts")
