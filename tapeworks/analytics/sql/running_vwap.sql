WITH sized AS (
    SELECT symbol, trade_ts, price, volume::DOUBLE AS volume FROM stored_trades
    WHERE isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
)
SELECT symbol, trade_ts, price, sum(volume) OVER so_far AS day_volume,
    sum(price * volume) OVER so_far / day_volume AS vwap
FROM sized WINDOW so_far AS (PARTITION BY symbol, trade_ts::DATE ORDER BY trade_ts)
