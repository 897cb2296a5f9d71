SELECT s AS symbol, p AS price,
    epoch_ms(CASE WHEN t BETWEEN -62135596800000 AND 253402300799999 THEN t END) AS trade_ts, v AS volume,
    CASE WHEN c IS NOT NULL THEN coalesce(array_to_string(c, ','), '') END AS trading_condition
FROM raw_ticks
