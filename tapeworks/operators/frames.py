"""Parse JSON frames into envelopes. A frame is accepted or rejected as a whole."""

from collections.abc import Callable
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.frames import (
    first_token,
    matches_fast_path,
    inspect_frame,
    read_frame,
)


def _frame_text(first_token_only: bool) -> Column:
    return first_token(F.col("frame")) if first_token_only else F.col("frame")


@lru_cache(maxsize=8)
def _validation_columns(
    _context: SparkContext, reader: Callable[[Column], Column], first_token_only: bool
) -> Column:
    # The expression is large, so it is cached per SparkContext. Wrapping it in a generator blocks predicate
    # pushdown, which would otherwise duplicate the parser expression in every filter.
    return F.inline(F.array(reader(_frame_text(first_token_only))))


def _with_validation(
    frames: DataFrame, reader: Callable[[Column], Column], first_token_only: bool
) -> DataFrame:
    return frames.select(
        "*",
        _validation_columns(frames.sparkSession.sparkContext, reader, first_token_only),
    )


def validate(frames: DataFrame, first_token_only: bool = False) -> DataFrame:
    """Add ``reason``, ``msg_type`` and ``msg_data`` to every frame; see ``read_frame``.

    With ``first_token_only``, everything after the first whitespace inside a frame is ignored.
    """
    return _with_validation(frames, read_frame, first_token_only)


def parse_valid_frames(frames: DataFrame, first_token_only: bool = False) -> DataFrame:
    """Return the valid frames with their parsed ``msg_type`` and ``msg_data``."""
    return (
        validate(frames, first_token_only)
        .filter(F.col("reason").isNull())
        .drop("reason")
    )


def rejected(frames: DataFrame, first_token_only: bool = False) -> DataFrame:
    """Return the invalid frames with their rejection ``reason``. Fast-path frames are skipped without parsing."""
    slow_path_frames = frames.filter(~matches_fast_path(_frame_text(first_token_only)))
    validated = _with_validation(slow_path_frames, inspect_frame, first_token_only)
    return validated.filter(F.col("reason").isNotNull()).select(
        *frames.columns, "reason"
    )


def compare_first_token(frames: DataFrame) -> DataFrame:
    """Compare the validity of each full frame with that of its first token."""
    n_trades = F.array_size("msg_data")
    token = first_token(F.col("frame"))
    full_frames = validate(frames).select(
        "seq", "frame", n_trades.alias("n_whole"), token.alias("token")
    )
    # Most frames are a single token and do not need to be parsed again.
    is_single_token = (F.col("token") == F.col("frame")).alias("is_whole")
    truncated_frames = full_frames.select(
        "seq", "n_whole", is_single_token, F.nullif("token", "frame").alias("frame")
    )
    n_token_trades = F.when(F.col("is_whole"), F.col("n_whole")).otherwise(n_trades)
    return validate(truncated_frames).select(
        "seq",
        F.col("n_whole").isNotNull().alias("whole_valid"),
        n_token_trades.isNotNull().alias("token_valid"),
        n_token_trades.alias("n_trades"),
    )
