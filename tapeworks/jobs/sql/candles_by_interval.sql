WITH sized AS (
    SELECT symbol, trade_ts, price, volume::DOUBLE AS volume FROM stored_trades
    WHERE isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
), widths AS (
    SELECT *, unnest([1, 5, 60, 1440]) AS width_minutes FROM sized
)
SELECT symbol, width_minutes, time_bucket(to_minutes(width_minutes), trade_ts) AS bucket_start,
    arg_min(price, trade_ts) AS open_price, max(price) AS high_price,
    min(price) AS low_price, arg_max(price, trade_ts) AS close_price,
    sum(volume) AS total_volume, count(*) AS n_trades, sum(price * volume) / sum(volume) AS vwap
FROM widths GROUP BY ALL
