WITH keyed AS (
    SELECT s AS symbol, p AS price, epoch_ms(t) AS trade_ts, v AS volume,
        CASE WHEN c IS NOT NULL THEN coalesce(array_to_string(c, ','), '') END AS trading_condition
    FROM raw_ticks WHERE t BETWEEN -62135596800000 AND 253402300799999
    QUALIFY row_number() OVER (PARTITION BY s, t ORDER BY seq DESC, pos DESC) = 1
), merged AS (
    SELECT * FROM keyed UNION ALL SELECT * FROM stored_trades ANTI JOIN keyed USING (symbol, trade_ts)
), touched AS (
    SELECT DISTINCT symbol, trade_ts::DATE AS trade_date FROM keyed
)
SELECT merged.symbol, trade_ts::DATE AS trade_date,
    arg_min(price, trade_ts) AS open_price, max(price) AS high_price,
    min(price) AS low_price, arg_max(price, trade_ts) AS close_price,
    sum(volume::DOUBLE) AS total_volume, count(*) AS n_trades, touched.symbol IS NOT NULL AS refreshed
FROM merged LEFT JOIN touched ON touched.symbol = merged.symbol AND touched.trade_date = trade_ts::DATE
WHERE isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
GROUP BY ALL
