WITH symbols AS (
    SELECT symbol FROM watchlist WHERE symbol IS NOT NULL UNION SELECT symbol FROM stored_trades
), traded AS (
    SELECT symbol, count(trade_ts) AS n_trades, max(trade_ts) AS last_trade_ts
    FROM symbols LEFT JOIN stored_trades USING (symbol) GROUP BY ALL
)
SELECT *, CASE
    WHEN NOT EXISTS (SELECT 1 FROM watchlist WHERE watchlist.symbol = traded.symbol) THEN 'unwatched'
    WHEN n_trades = 0 THEN 'silent'
    WHEN last_trade_ts < (SELECT max(trade_ts) FROM stored_trades) - INTERVAL 24 HOUR THEN 'stale'
    ELSE 'active' END AS coverage
FROM traded
