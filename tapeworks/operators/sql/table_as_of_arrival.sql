WITH standing AS (
    SELECT * FROM raw_ticks
    WHERE received_at <= TIMESTAMP '2025-03-07 18:00:00' AND t BETWEEN -62135596800000 AND 253402300799999
    QUALIFY row_number() OVER (PARTITION BY s, t ORDER BY seq DESC, pos DESC) = 1
)
SELECT s AS symbol, p AS price, epoch_ms(t) AS trade_ts, v AS volume,
    CASE WHEN c IS NOT NULL THEN coalesce(array_to_string(c, ','), '') END AS trading_condition,
    EXISTS (
        SELECT 1 FROM raw_ticks later
        WHERE later.s = standing.s AND later.t = standing.t AND later.received_at > TIMESTAMP '2025-03-07 18:00:00'
            AND (later.seq, later.pos) > (standing.seq, standing.pos)
    ) AS overwritten_later
FROM standing
