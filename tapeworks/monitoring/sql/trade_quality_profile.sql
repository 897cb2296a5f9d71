WITH ticks AS (
    SELECT DISTINCT ON (seq, pos) *, count(*) OVER (PARTITION BY s) AS n_rows FROM raw_ticks
)
SELECT s AS symbol, n_rows, count(*) AS n_trades,
    count(*) FILTER (NOT isfinite(p) OR p <= 0) AS n_bad_price,
    count(*) FILTER (NOT isfinite(v) OR v <= 0) AS n_bad_volume,
    count(*) FILTER (t::HUGEINT - epoch_ms(received_at) > 60000) AS n_future,
    count(*) FILTER (epoch_ms(received_at) - t::HUGEINT > 86400000) AS n_old,
    count(*) FILTER (c IS NULL OR list_count(c) = 0) AS n_no_codes
FROM ticks GROUP BY ALL
