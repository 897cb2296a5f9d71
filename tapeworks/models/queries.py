"""Entry points that fit and apply the models on the landed tables in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tapeworks.models import activity, anomalies, direction, trading_hours, volatility
from tapeworks.sources.landed import RAW_TICKS, STORED_TRADES


def forecast_hourly_trades(
    spark: SparkSession,
    data_dir: str,
    train_from: date = date(2025, 3, 3),
    forecast_from: date = date(2025, 3, 12),
    days: int = 3,
) -> DataFrame:
    """Forecast each symbol's hourly trade counts for ``days`` days, alongside the actual counts."""
    return activity.forecast(
        STORED_TRADES.load(spark, data_dir), train_from, forecast_from, days
    )


def predict_price_direction(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2025, 3, 12)
) -> DataFrame:
    """Predict the probability that each price change after the training period is upward, alongside its outcome."""
    return direction.predict(STORED_TRADES.load(spark, data_dir), train_before)


def cluster_trading_hours(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster symbols by the hours of the day in which they trade."""
    return trading_hours.cluster(STORED_TRADES.load(spark, data_dir), clusters)


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trade by how anomalous its price, size, delay and condition codes are for its symbol."""
    return anomalies.score(RAW_TICKS.load(spark, data_dir))


def forecast_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's volatility for its next trading day."""
    return volatility.forecast(STORED_TRADES.load(spark, data_dir))
