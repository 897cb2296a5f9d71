WITH verdicts AS (
    SELECT query_text AS symbol, session_id, looked_up_at, lookup_id,
        len([x FOR x IN candidates IF x.symbol = query_text]) > 0 AS is_valid
    FROM symbol_lookups
), flagged AS (
    SELECT *,
        is_valid IS DISTINCT FROM lag(is_valid) OVER (PARTITION BY symbol ORDER BY looked_up_at, lookup_id) AS opens
    FROM verdicts WHERE is_valid IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY symbol ORDER BY looked_up_at, lookup_id)::BIGINT AS period_no
    FROM flagged
)
SELECT symbol, period_no, is_valid, min(looked_up_at) AS valid_from,
    lead(min(looked_up_at)) OVER (PARTITION BY symbol ORDER BY period_no) AS valid_to, count(*) AS n_lookups
FROM numbered GROUP BY symbol, period_no, is_valid
