WITH ticks AS (SELECT DISTINCT ON (seq, pos) * FROM raw_ticks)
SELECT s AS symbol, t AS trade_ms, row_number() OVER by_arrival AS version_no, seq, pos, p AS price, v AS volume,
    received_at AS valid_from, lead(received_at) OVER by_arrival AS valid_to
FROM ticks
WINDOW by_arrival AS (PARTITION BY s, t ORDER BY seq, pos)
QUALIFY count(*) OVER (PARTITION BY s, t) > 1
