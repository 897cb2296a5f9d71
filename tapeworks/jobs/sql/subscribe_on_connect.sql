WITH verdicts AS (
    SELECT query_text AS symbol, session_id, looked_up_at, lookup_id,
        len([x FOR x IN candidates IF x.symbol = query_text]) > 0 AS is_valid
    FROM symbol_lookups
), expected AS (
    SELECT session_id, unnest((SELECT list(DISTINCT symbol) FROM watchlist WHERE symbol IS NOT NULL)) AS symbol
    FROM (SELECT DISTINCT session_id FROM symbol_lookups)
)
SELECT session_id, symbol, bool_or(v.is_valid) AS is_valid,
    CASE WHEN bool_or(v.is_valid) THEN json_object('type', 'subscribe', 'symbol', symbol)::VARCHAR END AS message
FROM expected LEFT JOIN verdicts v USING (session_id, symbol) GROUP BY session_id, symbol
