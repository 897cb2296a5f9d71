SELECT *, row_number() OVER (ORDER BY trade_ts) AS row_no FROM stored_trades
WHERE symbol = 'KORVQ:QKYQDQUM'
    AND trade_ts >= TIMESTAMP '2025-03-05 12:00:00' AND trade_ts < TIMESTAMP '2025-03-12 12:00:00'
ORDER BY trade_ts
