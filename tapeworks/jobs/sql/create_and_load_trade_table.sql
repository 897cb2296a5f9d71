SELECT symbol, trade_ts::DATE AS trade_date, count(*) AS n_rows,
    min(trade_ts) AS first_ts, max(trade_ts) AS last_ts, last(price ORDER BY trade_ts) AS last_price,
    count(*) FILTER (trading_condition IS NULL) AS n_null_condition,
    count(*) FILTER (trading_condition = '') AS n_empty_condition
FROM stored_trades GROUP BY ALL
