WITH ticks AS (
    SELECT DISTINCT ON (seq, pos) * FROM raw_ticks WHERE t BETWEEN -62135596800000 AND 253402300799999
), flagged AS (
    SELECT *, t - lag(t) OVER (PARTITION BY s ORDER BY t) > 30000 AS opens FROM ticks
), numbered AS (
    SELECT *, sum((opens IS TRUE)::INTEGER) OVER (PARTITION BY s ORDER BY t) AS burst_no FROM flagged
)
SELECT s AS symbol, epoch_ms(min(t)) AS first_ts, epoch_ms(max(t)) AS last_ts, count(*) AS n_trades,
    coalesce(sum(v::DOUBLE) FILTER (isfinite(v) AND v > 0), 0) AS total_volume
FROM numbered GROUP BY s, burst_no
