WITH priced AS (
    SELECT symbol, trade_ts, price FROM stored_trades WHERE isfinite(price) AND price > 0
), days AS (
    SELECT symbol, trade_ts::DATE AS trade_date, arg_min(price, trade_ts) AS open_price,
        arg_max(price, trade_ts) AS close_price, close_price::DOUBLE / open_price::DOUBLE - 1 AS change_ratio
    FROM priced GROUP BY symbol, trade_date
)
SELECT trade_date, CASE WHEN change_ratio > 0 THEN 'up' ELSE 'down' END AS direction,
    row_number() OVER (
        PARTITION BY trade_date, change_ratio > 0 ORDER BY abs(change_ratio) DESC, symbol)::INTEGER AS place,
    symbol, open_price, close_price, change_ratio
FROM days WHERE change_ratio <> 0 QUALIFY place <= 10
