"""Test that the models match or beat simple baselines on held-out data, without data leakage."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapeworks.functions.times import timestamp_literal
from tapeworks.models import (
    activity,
    anomalies,
    direction,
    queries,
    trading_hours,
    volatility,
)
from tapeworks.sources.landed import RAW_TICKS, STORED_TRADES
from tests.support.brute_force import group_by_key, read_price_series
from tests.support.rows import (
    assert_same_rows,
    create_dataframe,
    to_epoch_millis,
    read_table,
    to_tuples,
)

FIRST_DAY = datetime(2025, 3, 3)
SPLIT = datetime(2025, 3, 12)
HOUR = timedelta(hours=1)


def test_activity_forecast_is_complete_and_no_worse_than_baseline(spark, data_dir):
    trades = read_table(data_dir, "stored_trades")
    hourly_counts = Counter(
        (row["symbol"], (row["trade_ts"] - FIRST_DAY) // HOUR) for row in trades
    )

    def compute_baseline(symbol, hour):
        return (
            sum(
                hourly_counts[symbol, train_hour]
                for train_hour in range(hour % 24, 216, 24)
            )
            / 9
        )

    expected = [
        (
            symbol,
            FIRST_DAY + hour * HOUR,
            hourly_counts[symbol, hour],
            compute_baseline(symbol, hour),
        )
        for symbol in {symbol for symbol, hour in hourly_counts if 0 <= hour < 216}
        for hour in range(216, 288)
    ]
    result = to_tuples(queries.forecast_hourly_trades(spark, data_dir))
    assert_same_rows([row[:4] for row in result], expected)
    actual, baseline, predicted = np.array([row[2:] for row in result]).T
    assert predicted.min() >= 0
    assert ((predicted - actual) ** 2).sum() <= 1.05 * ((baseline - actual) ** 2).sum()


def test_activity_forecast_uses_only_training_data(spark, sample_dir):
    trades_df = STORED_TRADES.load(spark, sample_dir)
    trade_ts = F.col("trade_ts")
    train_df = trades_df.filter(
        (trade_ts >= timestamp_literal(FIRST_DAY))
        & (trade_ts < timestamp_literal(SPLIT))
    )
    forecasts = (
        activity.forecast(df, FIRST_DAY.date(), SPLIT.date(), 3)
        for df in (trades_df, train_df)
    )
    assert_same_rows(*(forecast_df.drop("actual_trades") for forecast_df in forecasts))


def test_direction_prediction_is_no_worse_than_previous_move_baseline(spark, data_dir):
    moves = []
    for symbol, series in read_price_series(data_dir).items():
        changes = [
            (ts, price > prev_price)
            for (_, prev_price), (ts, price) in zip(series, series[1:])
            if price != prev_price
        ]
        moves += [
            (symbol, ts, went_up, prev_up)
            for (_, prev_up), (ts, went_up) in zip(changes, changes[1:])
        ]
    train_outcomes = group_by_key(
        (prev_up, went_up) for _, ts, went_up, prev_up in moves if ts < SPLIT
    )
    baseline_prob_up = {
        prev_up: np.mean(train_outcomes[prev_up] or [0.5]) for prev_up in (False, True)
    }
    held_out = [move for move in moves if move[1] >= SPLIT]

    result = to_tuples(queries.predict_price_direction(spark, data_dir))
    assert_same_rows([row[:3] for row in result], [move[:3] for move in held_out])
    assert all(0 <= prob_up <= 1 for *_, prob_up in result)
    baseline_brier_score = np.mean(
        [
            (baseline_prob_up[prev_up] - went_up) ** 2
            for *_, went_up, prev_up in held_out
        ]
    )
    assert (
        np.mean([(prob_up - went_up) ** 2 for *_, went_up, prob_up in result])
        <= baseline_brier_score + 0.003
    )


def test_direction_prediction_ignores_current_price_and_future_trades(spark):
    rng = random.Random(5)
    history = [
        ("A", 100.0 + rng.random(), SPLIT + timedelta(seconds=i), 1.0, None)
        for i in range(-200, 5)
    ]
    cutoff_ts = SPLIT + timedelta(seconds=5)
    rising_rows = [("A", 200.0, cutoff_ts, 1.0, None)]
    falling_rows = [
        ("A", 50.0, cutoff_ts, 1.0, None),
        ("A", 40.0, cutoff_ts + HOUR, 1.0, None),
    ]
    predictions = (
        direction.predict(create_dataframe(spark, STORED_TRADES, history + rows), SPLIT)
        for rows in (rising_rows, falling_rows)
    )
    cutoff_filter = F.col("trade_ts") <= timestamp_literal(cutoff_ts)
    assert_same_rows(*(df.filter(cutoff_filter).drop("went_up") for df in predictions))


def best_multistart_cost(points: np.ndarray, num_clusters: int) -> float:
    rng, costs = np.random.default_rng(6), []
    for _ in range(200):
        centroids = points[rng.choice(len(points), num_clusters, replace=False)]
        for _ in range(20):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_clustering_converges_near_best_multistart_cost(spark, data_dir):
    hours_by_symbol = group_by_key(
        (row["symbol"], row["trade_ts"].hour)
        for row in read_table(data_dir, "stored_trades")
    )
    symbols, counts, labels, distances = zip(
        *to_tuples(queries.cluster_trading_hours(spark, data_dir))
    )
    assert dict(zip(symbols, counts)) == {
        symbol: len(hours)
        for symbol, hours in hours_by_symbol.items()
        if len(hours) >= 20
    }
    assert set(labels) == set(range(5))

    points = np.array(
        [
            np.bincount(hours_by_symbol[symbol], minlength=24)
            / len(hours_by_symbol[symbol])
            for symbol in symbols
        ]
    )
    centroids = np.array(
        [points[np.equal(labels, label)].mean(axis=0) for label in range(5)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), labels]
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    assert np.square(distances).sum() <= 1.25 * best_multistart_cost(points, 5)


def test_clustering_iterates_until_convergence(spark, monkeypatch):
    points = [([math.sqrt(i)],) for i in range(60)]
    profiles_df = (
        spark.createDataFrame(points, "profile array<double>").coalesce(1).cache()
    )
    converged_centroids = trading_hours.fit_centroids(profiles_df, clusters=3, starts=1)
    monkeypatch.setattr(trading_hours, "_FIRST_ITERATIONS", 1)
    assert (
        trading_hours.fit_centroids(profiles_df, clusters=3, starts=1)
        == converged_centroids
    )


def test_identical_profiles_share_cluster_with_fewer_profiles_than_clusters(spark):
    rows = [
        (symbol, 1.0, FIRST_DAY + timedelta(hours=hour, seconds=i), 1.0, None)
        for symbol, hour, count in (
            ("A", 1, 20),
            ("B", 1, 40),
            ("C", 9, 20),
            ("too thin", 5, 19),
        )
        for i in range(count)
    ]
    result_df = trading_hours.cluster(create_dataframe(spark, STORED_TRADES, rows))
    assert_same_rows(
        result_df, [("A", 20, 1, 0.0), ("B", 40, 1, 0.0), ("C", 20, 0, 0.0)]
    )


def test_injected_anomalies_score_highest_with_correct_cause(spark):
    rng = random.Random(7)

    def tick(seq, codes=("1",), price_factor=1.0, volume_factor=1.0, delay=0):
        symbol, base_price, ts = *[("cheap", 0.01), ("dear", 9_000.0)][
            seq % 2
        ], FIRST_DAY + timedelta(seconds=20 * seq)
        price = base_price * price_factor * rng.gauss(1, 0.002)
        volume = volume_factor * rng.lognormvariate(0, 1) / base_price
        return (
            seq,
            0,
            ts,
            list(codes),
            symbol,
            price,
            to_epoch_millis(ts) - rng.randint(0, 900) - delay,
            volume,
        )

    injected_anomalies = {
        100: ({"price_factor": 1.2}, "price"),
        301: ({"price_factor": math.nan}, "price"),
        500: ({"volume_factor": 1e4}, "size"),
        701: ({"volume_factor": -1.0}, "size"),
        900: ({"delay": 3_600_000}, "delay"),
        1101: ({"delay": -(2**62)}, "delay"),
    }
    rows = [
        tick(seq, **injected_anomalies.get(seq, ({},))[0]) for seq in range(2_000)
    ] + [tick(2_000, codes=["odd"])]
    ranked_df = anomalies.score(create_dataframe(spark, RAW_TICKS, rows)).orderBy(
        F.desc("unmeasurable"), F.desc("anomaly_score")
    )
    causes = to_tuples(ranked_df.select("seq", "main_cause"))
    assert dict(causes[: len(injected_anomalies)]) == {
        seq: cause for seq, (_, cause) in injected_anomalies.items()
    }
    assert (2_000, "code") in causes[:20]


def test_price_score_increases_with_deviation_and_is_uncapped(spark):
    prices = [100.0] * 50 + [200.0, 1e4, 1e9, math.nan]
    rows = [
        (seq, 0, FIRST_DAY, None, "A", price, to_epoch_millis(FIRST_DAY), 1.0)
        for seq, price in enumerate(prices)
    ]
    *_, moderate, severe, extreme, nan_row = sorted(
        anomalies.score(create_dataframe(spark, RAW_TICKS, rows)).collect()
    )
    assert (
        100 < moderate.price_score < severe.price_score < extreme.price_score
        and not extreme.unmeasurable
    )
    assert (nan_row.price_score, nan_row.unmeasurable, nan_row.main_cause) == (
        None,
        True,
        "price",
    )


def test_every_distinct_trade_has_finite_anomaly_score(spark, data_dir):
    result = to_tuples(
        queries.trade_anomaly_scores(spark, data_dir).select(
            "seq", "pos", "anomaly_score"
        )
    )
    distinct_keys = {
        (row["seq"], row["pos"]) for row in read_table(data_dir, "raw_ticks")
    }
    assert sorted(row[:2] for row in result) == sorted(distinct_keys)
    assert all(0 <= score < math.inf for *_, score in result)


def simulate_garch(seed: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Simulate GARCH(1,1) returns and their conditional variances (alpha 0.15, beta 0.8, long-run variance 1e-4)."""
    rng = np.random.default_rng(seed)
    variance = 1e-4
    rows = []
    for _ in range(length):
        rows.append((rng.normal(0, math.sqrt(variance)), variance))
        variance = 5e-6 + 0.15 * rows[-1][0] ** 2 + 0.8 * variance
    return np.array(rows).T


def test_volatility_forecast_has_no_held_out_leakage_and_is_robust_to_outliers(spark):
    prices = 100 * np.exp(simulate_garch(8, 20 * 24)[0].cumsum())
    rows = [
        ("A", price, FIRST_DAY + hour * HOUR, 1.0, None)
        for hour, price in enumerate(prices)
    ]
    rows_with_outlier = [*rows[:-12], ("A", 1e6, *rows[-12][2:]), *rows[-11:]]
    clean, with_outlier = (
        volatility.forecast(create_dataframe(spark, STORED_TRADES, trades)).first()
        for trades in (rows, rows_with_outlier)
    )
    assert with_outlier.held_out_forecast == pytest.approx(clean.held_out_forecast)
    assert with_outlier.held_out_realized > 100 * clean.held_out_realized
    assert (
        clean.forecast_volatility
        < with_outlier.forecast_volatility
        < 1.5 * clean.forecast_volatility
    )


def test_volatility_forecast_beats_constant_variance_on_held_out_day(spark):
    rows, true_volatility = [], {}
    for seed in range(60):
        returns, variances = simulate_garch(seed, 31 * 24)
        prices = 100 * np.exp(returns[:-24].cumsum())
        rows += [
            (str(seed), price, FIRST_DAY + hour * HOUR, 1.0, None)
            for hour, price in enumerate(prices)
        ]
        true_volatility[str(seed)] = math.sqrt(variances[-24:].sum())
    result = volatility.forecast(create_dataframe(spark, STORED_TRADES, rows)).collect()
    assert {row.last_date for row in result} == {date(2025, 4, 1)}
    model_sse, baseline_sse = (
        sum((row[column] - true_volatility[row.symbol]) ** 2 for row in result)
        for column in ("forecast_volatility", "long_run_volatility")
    )
    assert model_sse < 0.9 * baseline_sse


def test_shared_volatility_model_returns_finite_forecast_per_symbol(spark, data_dir):
    result = (
        queries.forecast_volatility(spark, data_dir)
        .drop("last_date", "held_out_date")
        .collect()
    )
    symbols = {row["symbol"] for row in read_table(data_dir, "stored_trades")}
    assert sorted(row.symbol for row in result) == sorted(symbols)
    assert all(0 < row.forecast_volatility < math.inf for row in result)
    assert len({(row.decay, row.anchor) for row in result}) == 1
