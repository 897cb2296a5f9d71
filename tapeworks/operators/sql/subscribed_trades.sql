WITH verdicts AS (
    SELECT query_text AS symbol, session_id, looked_up_at, lookup_id,
        len([x FOR x IN candidates IF x.symbol = query_text]) > 0 AS is_valid
    FROM symbol_lookups
), latest AS (
    SELECT * FROM verdicts
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY looked_up_at DESC, lookup_id DESC) = 1
)
SELECT seq, pos, s AS symbol, p AS price, t AS trade_ms, v AS volume FROM raw_ticks
WHERE s IN (SELECT symbol FROM watchlist) AND s IN (SELECT symbol FROM latest WHERE is_valid)
