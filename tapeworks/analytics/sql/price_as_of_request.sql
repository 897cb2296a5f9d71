WITH priced AS (
    SELECT symbol, trade_ts, price FROM stored_trades WHERE isfinite(price) AND price > 0
)
SELECT request_id, arg_max(price, trade_ts) AS price, max(trade_ts) AS price_ts,
    min(epoch_ms(to_ts) - epoch_ms(trade_ts)) AS age_ms
FROM range_requests r LEFT JOIN priced ON priced.symbol = r.symbol AND trade_ts <= coalesce(to_ts, 'infinity')
GROUP BY ALL
