WITH verdicts AS (
    SELECT query_text AS symbol, session_id, looked_up_at, lookup_id,
        len([x FOR x IN candidates IF x.symbol = query_text]) > 0 AS is_valid
    FROM symbol_lookups
), latest AS (
    SELECT * FROM verdicts
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY looked_up_at DESC, lookup_id DESC) = 1
), watched AS (
    SELECT symbol, count(*) AS n_entries FROM watchlist WHERE symbol IS NOT NULL GROUP BY ALL
)
SELECT symbol,
    CASE WHEN lookup_id IS NULL THEN 'never_looked_up' WHEN is_valid IS NULL THEN 'lookup_failed'
        ELSE 'not_found' END AS cause,
    (SELECT max(v.looked_up_at) FROM verdicts v WHERE v.symbol = watched.symbol AND v.is_valid) AS last_valid_at,
    n_entries
FROM watched LEFT JOIN latest USING (symbol) WHERE is_valid IS NOT TRUE
