WITH closes AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, trade_ts) AS start, arg_max(price, trade_ts) AS close_price
    FROM stored_trades WHERE isfinite(price) AND price > 0 GROUP BY ALL
), returns AS (
    SELECT symbol, start::DATE AS trade_date,
        ln(close_price::DOUBLE / lag(close_price) OVER (PARTITION BY symbol, start::DATE ORDER BY start)) AS change
    FROM closes
)
SELECT symbol, trade_date, count(change) AS n_returns, sqrt(sum(change * change)) AS volatility
FROM returns GROUP BY ALL
