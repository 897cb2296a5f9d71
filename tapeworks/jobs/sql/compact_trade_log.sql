WITH ticks AS (
    SELECT DISTINCT ON (seq, pos) * FROM raw_ticks WHERE t BETWEEN -62135596800000 AND 253402300799999
)
SELECT s AS symbol, p AS price, epoch_ms(t) AS trade_ts, v AS volume,
    CASE WHEN c IS NOT NULL THEN coalesce(array_to_string(c, ','), '') END AS trading_condition,
    seq, pos, count(*) OVER (PARTITION BY s, t) AS n_writes
FROM ticks QUALIFY row_number() OVER (PARTITION BY s, t ORDER BY seq DESC, pos DESC) = 1
