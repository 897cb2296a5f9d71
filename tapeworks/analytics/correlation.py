"""Pairwise return correlations and groups of correlated symbols.

The correlation matrix is split into tiles with a bounded number of symbols, and each task computes one tile using
matrix multiplication. This avoids generating a row per symbol pair and hour; tasks emit only qualifying pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.analytics.series import hourly_returns, filter_valid_prices
from tapeworks.plans.components import with_component
from tapeworks.shipping import register_pickle_by_value
from tapeworks.sources.workspace import materialize

register_pickle_by_value(__name__)

SYMBOLS_PER_BLOCK = 256
# Limits the block size for long histories, keeping each block's symbol-by-hour matrix near 16 MB.
_CELLS_PER_BLOCK = 2_000_000
# Below this fraction of the raw sum of squares, catastrophic cancellation makes a single-pass variance unreliable.
_CANCELLATION_LIMIT = 1e-4


def choose_block_count(n_symbols: int, block_size: int, cores: int) -> int:
    """Choose enough blocks to respect ``block_size`` and give each core two tiles (block pairs)."""
    return max(
        1,
        math.ceil(n_symbols / block_size),
        min(n_symbols, math.ceil(2 * math.sqrt(cores))),
    )


def correlations(
    trades: DataFrame,
    min_hours: int = 3,
    at_least: float | None = None,
    block_size: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Compute the Pearson correlation of hourly returns for each symbol pair over their overlapping hours.

    The correlation is null if either symbol's returns are constant over those hours. If ``at_least`` is set, only
    pairs with at least that correlation are returned.
    """
    series = materialize(
        hourly_returns(trades)
        .groupBy("symbol")
        .agg(F.collect_list(F.struct("start", "change")).alias("hours"))
    )
    n_hours = series.select(F.explode("hours.start")).distinct().count()
    cores = trades.sparkSession.sparkContext.defaultParallelism
    n_blocks = choose_block_count(
        series.count(), min(block_size, _CELLS_PER_BLOCK // (n_hours + 1) + 1), cores
    )

    def correlate(key: tuple, tile: pa.Table) -> pa.Table:
        return _correlate_tile(
            tile, key[0].as_py(), key[1].as_py(), min_hours, at_least
        )

    return (
        series.withColumn("block", F.pmod(F.hash("symbol"), F.lit(n_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .withColumns(
            {
                "tile_row": F.least("block", "partner"),
                "tile_column": F.greatest("block", "partner"),
            }
        )
        .groupBy("tile_row", "tile_column")
        .applyInArrow(
            correlate,
            "symbol_a string, symbol_b string, n_hours bigint, correlation double",
        )
    )


def comoving_groups(
    trades: DataFrame, min_hours: int = 10, at_least: float = 0.7
) -> DataFrame:
    """Group symbols into connected components of highly correlated pairs, each labelled by its smallest symbol."""
    edges = correlations(trades, min_hours, at_least).withColumnsRenamed(
        {"symbol_a": "a", "symbol_b": "b"}
    )
    members = materialize(
        with_component(
            filter_valid_prices(trades).select("symbol").distinct(), "symbol", edges
        )
    )
    groups = members.groupBy("component").agg(
        F.min("symbol").alias("group_symbol"), F.count("*").alias("group_size")
    )
    return members.join(groups, "component").drop("component")


def _correlate_tile(
    tile: pa.Table,
    row_block: int,
    column_block: int,
    min_hours: int,
    at_least: float | None,
) -> pa.Table:
    tile = tile.sort_by("symbol")
    hours = tile["hours"].combine_chunks()
    starts, changes = (field.to_numpy() for field in hours.flatten().flatten())
    distinct_starts, hour_indices = np.unique(starts, return_inverse=True)
    returns = np.full((len(tile), len(distinct_starts)), np.nan)
    returns[hours.value_parent_indices().to_numpy(), hour_indices] = changes

    rows, columns = (
        np.flatnonzero(tile["block"].to_numpy() == block)
        for block in (row_block, column_block)
    )
    n_hours, pearson = _pearson(returns[rows], returns[columns], min_hours)
    pair_mask = n_hours >= min_hours
    if at_least is not None:
        pair_mask &= pearson >= at_least
    i, j = np.nonzero(np.triu(pair_mask, 1) if row_block == column_block else pair_mask)
    symbols = tile["symbol"].cast(pa.string())
    return pa.table(
        {
            "symbol_a": symbols.take(np.minimum(rows[i], columns[j])),
            "symbol_b": symbols.take(np.maximum(rows[i], columns[j])),
            "n_hours": n_hours[i, j].astype(np.int64),
            "correlation": pa.array(pearson[i, j], from_pandas=True),
        }
    )


def _pearson(
    left: np.ndarray, right: np.ndarray, min_hours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping hour counts and correlations for all left/right row pairs. NaN inputs are missing hours."""
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).T.astype(float)
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    n_hours = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    sum_sq_x = x**2 @ has_y
    sum_sq_y = has_x @ y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = sum_sq_x - sum_x**2 / n_hours
        sum_sq_dev_y = sum_sq_y - sum_y**2 / n_hours
        pearson = (x @ y - sum_x * sum_y / n_hours) / (
            np.sqrt(sum_sq_dev_x) * np.sqrt(sum_sq_dev_y)
        )

    is_unstable = (sum_sq_dev_x < _CANCELLATION_LIMIT * sum_sq_x) | (
        sum_sq_dev_y < _CANCELLATION_LIMIT * sum_sq_y
    )
    for i, j in np.argwhere(is_unstable & (n_hours >= min_hours)):
        pair = np.stack([left[i], right[j]])
        pair = pair[:, np.isfinite(pair).all(axis=0)]
        pearson[i, j] = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
    return n_hours, pearson.clip(-1, 1)
