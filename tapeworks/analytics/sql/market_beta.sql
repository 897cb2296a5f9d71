WITH closes AS (
    SELECT symbol, time_bucket(INTERVAL 1 HOUR, trade_ts) AS start, arg_max(price, trade_ts) AS close_price
    FROM stored_trades WHERE isfinite(price) AND price > 0 GROUP BY ALL
), returns AS (
    SELECT now.symbol, now.start, now.close_price::DOUBLE / prior.close_price::DOUBLE - 1 AS change
    FROM closes now JOIN closes prior ON prior.symbol = now.symbol AND prior.start = now.start - INTERVAL 1 HOUR
), compared AS (
    SELECT *, avg(change) OVER (
        PARTITION BY start ORDER BY symbol
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS market
    FROM returns
)
SELECT symbol, count(*) AS n_hours,
    CASE WHEN min(market) < max(market) THEN regr_slope(change, market) END AS beta,
    CASE WHEN min(market) < max(market) THEN regr_intercept(change, market) END AS alpha
FROM compared WHERE market IS NOT NULL GROUP BY ALL HAVING n_hours >= 5
