"""Predicts the probability that a symbol's next price change is upward.

Because of bid-ask bounce, a move tends to reverse the previous one, especially when it follows quickly.
The model is a lookup table of up-move rates by context, with each finer context smoothed towards its parent.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeworks.analytics.series import filter_valid_prices, time_order
from tapeworks.functions.times import MINUTE, SECOND, timestamp_literal, to_millis
from tapeworks.sources.workspace import materialize

# Ordered from coarse to fine. With cardinalities of 2, 4 and 3, the model has at most 24 rows.
CONTEXT_COLUMNS = ("last_move", "pause", "move_before_last")
_PAUSE_LIMITS_MS = (SECOND, 30 * SECOND, 10 * MINUTE)
# Number of moves at which a context's observed rate and its parent's estimate have equal weight.
_SMOOTHING_MOVES = 200


def extract_price_moves(trades: DataFrame) -> DataFrame:
    """Return each price change after a symbol's first, with its ``went_up`` label and context features.

    The features are known before the new price, so they do not leak the label.
    """

    def build_move_columns(window: WindowSpec) -> dict[str, Column]:
        gap_ms = F.col("ms") - F.lag("ms").over(window)
        return {
            "move": F.signum(F.col("price") - F.lag("price").over(window)).cast("int"),
            "pause": sum((gap_ms > limit).cast("int") for limit in _PAUSE_LIMITS_MS),
        }

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "last_move": F.lag("move").over(window),
            "move_before_last": F.lag("move", 2, 0).over(window),
        }

    diffs = time_order().neighbours(
        filter_valid_prices(trades).withColumn("ms", to_millis("trade_ts")),
        1,
        build_move_columns,
    )
    moves = time_order().neighbours(
        diffs.filter(F.col("move") != 0), 2, build_lag_columns
    )
    return moves.filter(F.col("last_move").isNotNull()).select(
        "symbol", "trade_ts", (F.col("move") > 0).alias("went_up"), *CONTEXT_COLUMNS
    )


def fit(moves: DataFrame, is_training: Column) -> DataFrame:
    """Estimate ``prob_up`` for every observed context, using only the labels of the training moves."""
    counts = moves.groupBy(*CONTEXT_COLUMNS).agg(
        F.count_if(is_training).alias("n"),
        F.count_if(is_training & F.col("went_up")).alias("ups"),
    )

    def sum_counts(depth: int) -> list[Column]:
        return [
            F.sum(name).over(Window.partitionBy(*CONTEXT_COLUMNS[:depth]))
            for name in ("ups", "n")
        ]

    estimate = F.coalesce(F.try_divide(*sum_counts(1)), F.lit(0.5))
    for depth in range(2, len(CONTEXT_COLUMNS) + 1):
        n_up, n_moves = sum_counts(depth)
        estimate = (n_up + _SMOOTHING_MOVES * estimate) / (n_moves + _SMOOTHING_MOVES)
    return counts.select(*CONTEXT_COLUMNS, estimate.alias("prob_up"))


def predict(trades: DataFrame, train_before: datetime) -> DataFrame:
    """Train on the moves before ``train_before`` and score those at or after it."""
    moves = materialize(extract_price_moves(trades))
    is_training = F.col("trade_ts") < timestamp_literal(train_before)
    scored = moves.filter(~is_training).join(
        F.broadcast(fit(moves, is_training)), list(CONTEXT_COLUMNS)
    )
    return scored.select("symbol", "trade_ts", "went_up", "prob_up")
