WITH priced AS (
    SELECT symbol, trade_ts, price FROM stored_trades WHERE isfinite(price) AND price > 0
), counts AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, trade_ts) AS bucket_start, count(*) AS n FROM priced GROUP BY ALL
), grid AS (
    SELECT symbol, unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 5 MINUTE)) AS bucket_start
    FROM counts GROUP BY symbol, bucket_start::DATE
)
SELECT grid.symbol, bucket_start, coalesce(n, 0) AS n_trades, price, trade_ts AS price_ts
FROM grid LEFT JOIN counts USING (symbol, bucket_start)
ASOF JOIN priced ON priced.symbol = grid.symbol AND trade_ts < grid.bucket_start + INTERVAL 5 MINUTE
