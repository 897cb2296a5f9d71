WITH trades AS (
    SELECT seq, (generate_subscripts(msg_data, 1) - 1)::INTEGER AS pos, unnest(msg_data) AS trade
    FROM parsed_envelopes
)
SELECT seq, pos, trade.p, trade.v,
    coalesce(TRY_CAST(trade.p AS FLOAT), (sign(trade.p) * 'inf'::DOUBLE)::FLOAT) AS price,
    coalesce(TRY_CAST(trade.v AS FLOAT), (sign(trade.v) * 'inf'::DOUBLE)::FLOAT) AS volume
FROM trades
