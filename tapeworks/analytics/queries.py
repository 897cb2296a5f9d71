"""Analytics queries over the stored trades in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tapeworks.analytics import (
    averages,
    charts,
    correlation,
    flow,
    moves,
    requests,
    risk,
)
from tapeworks.sources.landed import RANGE_REQUESTS, STORED_TRADES


def quote_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's last price, day range and change since its previous close."""
    return charts.quote_board(STORED_TRADES.load(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day."""
    return charts.top_movers(STORED_TRADES.load(spark, data_dir))


def filled_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled five-minute price series per symbol and day."""
    return charts.forward_fill_prices(STORED_TRADES.load(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to at most four trades per symbol and 15-minute interval, preserving the chart's shape."""
    return charts.downsample(STORED_TRADES.load(spark, data_dir))


def serve_range_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade count and OHLC prices for each requested symbol and time range."""
    return requests.range_summaries(
        RANGE_REQUESTS.load(spark, data_dir), STORED_TRADES.load(spark, data_dir)
    )


def price_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known price as of each requested timestamp."""
    return requests.prices_as_of(
        RANGE_REQUESTS.load(spark, data_dir), STORED_TRADES.load(spark, data_dir)
    )


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with the day's cumulative volume and volume-weighted average price (VWAP)."""
    return averages.running_vwap(STORED_TRADES.load(spark, data_dir))


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands: the mean of the last 20 minute closes, plus and minus two standard deviations."""
    return averages.bollinger_bands(STORED_TRADES.load(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of minute closes."""
    return averages.exponential_moving_averages(STORED_TRADES.load(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price outliers: trades more than 5% from the median of their neighbours."""
    return risk.detect_spikes(STORED_TRADES.load(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility from five-minute returns."""
    return risk.realized_volatility(STORED_TRADES.load(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's largest peak-to-trough decline."""
    return risk.max_drawdown(STORED_TRADES.load(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the mean hourly return of the other symbols."""
    return risk.market_beta(STORED_TRADES.load(spark, data_dir))


def buy_sell_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split hourly volume into buys and sells using the tick rule."""
    return flow.hourly_order_flow(STORED_TRADES.load(spark, data_dir))


def price_move_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades where the price has moved at least 1% since the previous move event."""
    return moves.detect_move_events(STORED_TRADES.load(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly return correlations for symbol pairs with at least three overlapping hours."""
    return correlation.correlations(STORED_TRADES.load(spark, data_dir))


def comoving_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols that are linked by high correlation, directly or transitively."""
    return correlation.comoving_groups(STORED_TRADES.load(spark, data_dir))
