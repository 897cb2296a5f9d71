WITH closes AS (
    SELECT symbol, time_bucket(INTERVAL 1 MINUTE, trade_ts) AS start, arg_max(price, trade_ts) AS close_price
    FROM stored_trades WHERE isfinite(price) AND price > 0 GROUP BY ALL
)
SELECT symbol, start AS minute_start, close_price,
    CASE WHEN count(*) OVER recent = 20 THEN avg(close_price::DOUBLE) OVER recent END AS moving_average,
    moving_average + 2 * stddev_pop(close_price::DOUBLE) OVER recent AS upper_band,
    moving_average - 2 * stddev_pop(close_price::DOUBLE) OVER recent AS lower_band
FROM closes WINDOW recent AS (PARTITION BY symbol ORDER BY start ROWS 19 PRECEDING)
