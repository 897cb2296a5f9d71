WITH keyed AS (
    SELECT s AS symbol, p AS price, epoch_ms(t) AS trade_ts, v AS volume,
        CASE WHEN c IS NOT NULL THEN coalesce(array_to_string(c, ','), '') END AS trading_condition
    FROM raw_ticks WHERE t BETWEEN -62135596800000 AND 253402300799999
    QUALIFY row_number() OVER (PARTITION BY s, t ORDER BY seq DESC, pos DESC) = 1
)
SELECT symbol, trade_ts, price,
    lag(trade_ts) OVER by_time AS previous_ts, lag(price) OVER by_time AS previous_price
FROM keyed WHERE isfinite(price) AND price > 0
WINDOW by_time AS (PARTITION BY symbol ORDER BY trade_ts)
QUALIFY epoch_ms(trade_ts) - epoch_ms(previous_ts) <= 60000
    AND abs(price::DOUBLE - previous_price) * 50 > previous_price
