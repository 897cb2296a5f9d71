WITH ticks AS (SELECT DISTINCT ON (seq, pos) * FROM raw_ticks), counted AS (
    SELECT s, c, count(*) OVER (PARTITION BY s) AS total FROM ticks
), codes AS (
    SELECT s AS symbol, unnest(list_distinct(c)) AS condition_code, total FROM counted
)
SELECT symbol, condition_code, count(*) AS n_trades, count(*) / max(total) AS trade_share
FROM codes WHERE condition_code IS NOT NULL GROUP BY ALL
