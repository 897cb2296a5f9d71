WITH writes AS (
    SELECT s AS symbol, p AS price, epoch_ms(t) AS trade_ts, v AS volume,
        CASE WHEN c IS NOT NULL THEN coalesce(array_to_string(c, ','), '') END AS trading_condition,
        CASE WHEN received_at < TIMESTAMP '2025-03-12' THEN 2 ELSE 3 END AS write_no
    FROM raw_ticks WHERE t BETWEEN -62135596800000 AND 253402300799999
    QUALIFY row_number() OVER (PARTITION BY s, t, write_no ORDER BY seq DESC, pos DESC) = 1
    UNION ALL SELECT *, 1 FROM stored_trades
), kept AS (
    SELECT * FROM writes
    QUALIFY trade_ts >= TIMESTAMP '2025-03-10'
        OR row_number() OVER (PARTITION BY symbol, trade_ts, write_no = 3 ORDER BY write_no DESC) = 1
)
SELECT * EXCLUDE (write_no), count(*) OVER (PARTITION BY symbol, trade_ts) AS n_versions
FROM kept
QUALIFY row_number() OVER (PARTITION BY symbol, trade_ts ORDER BY write_no DESC) = 1
