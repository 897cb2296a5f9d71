SELECT s AS symbol, p AS price, epoch_ms(t) AS trade_ts, v AS volume,
    CASE WHEN c IS NOT NULL THEN coalesce(array_to_string(c, ','), '') END AS trading_condition
FROM raw_ticks WHERE isfinite(p) AND p > 0 AND t BETWEEN -62135596800000 AND 253402300799999
QUALIFY row_number() OVER (PARTITION BY s ORDER BY t DESC, seq DESC, pos DESC) = 1
