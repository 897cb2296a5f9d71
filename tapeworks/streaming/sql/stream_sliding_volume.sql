WITH ticks AS (
    SELECT DISTINCT ON (seq, pos) * FROM raw_ticks WHERE t BETWEEN -62135596800000 AND 253402300799999
), windowed AS (
    SELECT s AS symbol, date_trunc('minute', epoch_ms(t)) - to_minutes(unnest(range(5))) AS window_start,
        p::DOUBLE AS price, v::DOUBLE AS volume
    FROM ticks WHERE isfinite(p) AND p > 0 AND isfinite(v) AND v > 0
)
SELECT symbol, window_start, count(*) AS n_trades, sum(volume) AS total_volume,
    sum(price * volume) / sum(volume) AS vwap
FROM windowed GROUP BY ALL
