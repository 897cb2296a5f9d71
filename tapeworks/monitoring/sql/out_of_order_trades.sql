WITH ticks AS (
    SELECT DISTINCT ON (seq, pos) * FROM raw_ticks WHERE t BETWEEN -62135596800000 AND 253402300799999
), lateness AS (
    SELECT s, greatest(0, max(t) OVER (
        PARTITION BY s ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t) AS late
    FROM ticks
)
SELECT s AS symbol, count(*) AS n_trades, count(*) FILTER (late > 0) AS n_late,
    count(*) FILTER (late > 60000) AS n_over_minute, count(*) FILTER (late > 3600000) AS n_over_hour,
    max(late) AS max_late_ms
FROM lateness GROUP BY ALL
