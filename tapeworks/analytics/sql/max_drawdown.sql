WITH priced AS (
    SELECT symbol, trade_ts, price FROM stored_trades WHERE isfinite(price) AND price > 0
), falls AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY trade_ts) AS peak_price,
        1 - price::DOUBLE / peak_price AS drawdown
    FROM priced
), worst AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, trade_ts) = 1
)
SELECT symbol,
    (SELECT min(p.trade_ts) FROM priced p WHERE p.symbol = worst.symbol AND p.price = peak_price) AS peak_ts,
    peak_price, trade_ts AS trough_ts, price AS trough_price, drawdown
FROM worst
