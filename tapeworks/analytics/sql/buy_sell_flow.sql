WITH sized AS (
    SELECT symbol, trade_ts, price, volume::DOUBLE AS volume FROM stored_trades
    WHERE isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
), ticked AS (
    SELECT *, nullif(sign(price - lag(price) OVER (PARTITION BY symbol ORDER BY trade_ts)), 0) AS tick FROM sized
), sided AS (
    SELECT *, last_value(tick IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_ts) AS side FROM ticked
)
SELECT symbol, date_trunc('hour', trade_ts) AS hour_start,
    coalesce(sum(volume) FILTER (side = 1), 0) AS buy_volume,
    coalesce(sum(volume) FILTER (side = -1), 0) AS sell_volume,
    coalesce(sum(volume) FILTER (side IS NULL), 0) AS unknown_volume
FROM sided GROUP BY ALL
