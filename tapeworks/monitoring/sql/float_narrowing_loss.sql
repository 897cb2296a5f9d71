WITH trades AS (
    SELECT unnest(msg_data) AS trade FROM parsed_envelopes
), amounts AS (
    SELECT trade.s AS symbol, 'price' AS field_name, trade.p AS amount FROM trades
    UNION ALL SELECT trade.s, 'volume', trade.v FROM trades
), errors AS (
    SELECT *, abs(TRY_CAST(amount AS FLOAT)::DOUBLE - amount) AS error
    FROM amounts WHERE symbol IS NOT NULL AND isfinite(amount)
)
SELECT symbol, field_name, count(*) AS n_values, count(*) FILTER (error IS NULL) AS n_overflow,
    count(*) FILTER (error > 0) AS n_changed, max(error) AS max_abs_error,
    max(error / abs(amount)) FILTER (amount <> 0) AS max_rel_error
FROM errors GROUP BY ALL
