WITH priced AS (
    SELECT symbol, trade_ts, price FROM stored_trades WHERE isfinite(price) AND price > 0
)
SELECT symbol, trade_ts, price,
    row_number() OVER (quarter ORDER BY trade_ts) = 1 AS is_first,
    row_number() OVER (quarter ORDER BY trade_ts DESC) = 1 AS is_last,
    row_number() OVER (quarter ORDER BY price, trade_ts) = 1 AS is_low,
    row_number() OVER (quarter ORDER BY price DESC, trade_ts) = 1 AS is_high
FROM priced
WINDOW quarter AS (PARTITION BY symbol, time_bucket(INTERVAL 15 MINUTE, trade_ts))
QUALIFY is_first OR is_last OR is_low OR is_high
