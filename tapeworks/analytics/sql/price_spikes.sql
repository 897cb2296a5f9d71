WITH priced AS (
    SELECT symbol, trade_ts, price FROM stored_trades WHERE isfinite(price) AND price > 0
)
SELECT symbol, trade_ts, price, median(price::DOUBLE) OVER around AS median_price,
    count(*) OVER around::INTEGER AS n_neighbours
FROM priced
WINDOW around AS (
    PARTITION BY symbol ORDER BY trade_ts ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY n_neighbours >= 4 AND abs(price - median_price) * 20 > median_price
