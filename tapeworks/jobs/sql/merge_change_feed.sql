WITH keyed AS (
    SELECT s AS symbol, p AS price, epoch_ms(t) AS trade_ts, v AS volume,
        CASE WHEN c IS NOT NULL THEN coalesce(array_to_string(c, ','), '') END AS trading_condition
    FROM raw_ticks WHERE t BETWEEN -62135596800000 AND 253402300799999
    QUALIFY row_number() OVER (PARTITION BY s, t ORDER BY seq DESC, pos DESC) = 1
)
SELECT n.symbol, n.trade_ts, CASE WHEN o.symbol IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    o.price AS old_price, o.volume AS old_volume, o.trading_condition AS old_condition,
    n.price AS new_price, n.volume AS new_volume, n.trading_condition AS new_condition
FROM keyed n LEFT JOIN stored_trades o ON o.symbol = n.symbol AND o.trade_ts = n.trade_ts
WHERE o.symbol IS NULL OR o.price IS DISTINCT FROM n.price OR o.volume IS DISTINCT FROM n.volume
    OR o.trading_condition IS DISTINCT FROM n.trading_condition
