WITH priced AS (
    SELECT symbol, trade_ts, price FROM stored_trades WHERE isfinite(price) AND price > 0
)
SELECT request_id, count(trade_ts) AS n_trades, arg_min(price, trade_ts) AS open_price, max(price) AS high_price,
    min(price) AS low_price, arg_max(price, trade_ts) AS close_price
FROM range_requests r LEFT JOIN priced ON priced.symbol = r.symbol
    AND trade_ts >= coalesce(from_ts, '-infinity') AND trade_ts < coalesce(to_ts, 'infinity')
GROUP BY ALL
