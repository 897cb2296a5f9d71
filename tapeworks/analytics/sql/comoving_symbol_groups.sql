WITH RECURSIVE closes AS (
    SELECT symbol, time_bucket(INTERVAL 1 HOUR, trade_ts) AS start, arg_max(price, trade_ts) AS close_price
    FROM stored_trades WHERE isfinite(price) AND price > 0 GROUP BY ALL
), returns AS (
    SELECT now.symbol, now.start, now.close_price::DOUBLE / prior.close_price::DOUBLE - 1 AS change
    FROM closes now JOIN closes prior ON prior.symbol = now.symbol AND prior.start = now.start - INTERVAL 1 HOUR
), pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_hours,
        CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS correlation
    FROM returns a JOIN returns b ON a.start = b.start AND a.symbol < b.symbol GROUP BY ALL
), links AS (
    SELECT unnest([symbol_a, symbol_b]) AS near, unnest([symbol_b, symbol_a]) AS far
    FROM pairs WHERE n_hours >= 10 AND correlation >= 0.7
), reached AS (
    SELECT symbol, symbol AS member FROM closes
    UNION SELECT symbol, far FROM reached JOIN links ON near = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reached GROUP BY ALL
