SELECT 'raw' AS tier, symbol, trade_ts AS start_ts, 1::BIGINT AS n_trades, price AS last_price,
    volume::DOUBLE AS total_volume
FROM stored_trades WHERE trade_ts >= TIMESTAMP '2025-03-08'
UNION ALL
SELECT 'hourly', symbol, date_trunc('hour', trade_ts), count(*), last(price ORDER BY trade_ts),
    coalesce(sum(volume::DOUBLE) FILTER (isfinite(volume) AND volume > 0), 0)
FROM stored_trades WHERE trade_ts < TIMESTAMP '2025-03-08' GROUP BY 2, 3
