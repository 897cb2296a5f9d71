WITH ticks AS (
    SELECT DISTINCT ON (seq, pos) * FROM raw_ticks WHERE t BETWEEN -62135596800000 AND 253402300799999
), ranked AS (
    SELECT s, t, CASE WHEN isfinite(v) AND v > 0 THEN v::DOUBLE ELSE 0 END AS volume,
        row_number() OVER (PARTITION BY s, t ORDER BY seq DESC, pos DESC) AS place
    FROM ticks
)
SELECT s AS symbol, epoch_ms(t)::DATE AS trade_date,
    count(*) FILTER (place = 1) AS n_kept, count(*) FILTER (place > 1) AS n_lost,
    sum(volume) FILTER (place = 1) AS kept_volume, coalesce(sum(volume) FILTER (place > 1), 0) AS lost_volume,
    max(place) AS max_per_key
FROM ranked GROUP BY ALL
