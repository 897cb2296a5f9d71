WITH priced AS (
    SELECT symbol, trade_ts, price FROM stored_trades WHERE isfinite(price) AND price > 0
), dated AS (
    SELECT *, trade_ts::DATE = max(trade_ts::DATE) OVER (PARTITION BY symbol) AS on_last_day FROM priced
)
SELECT symbol, max(trade_ts) AS last_ts, arg_max(price, trade_ts) AS last_price,
    max(price) FILTER (on_last_day) AS day_high, min(price) FILTER (on_last_day) AS day_low,
    arg_max(price, trade_ts) FILTER (NOT on_last_day) AS previous_close,
    last_price::DOUBLE / previous_close::DOUBLE - 1 AS change_ratio
FROM dated GROUP BY symbol
