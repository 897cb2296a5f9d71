WITH trades AS (
    SELECT seq, (generate_subscripts(msg_data, 1) - 1)::INTEGER AS pos, unnest(msg_data) AS trade
    FROM parsed_envelopes
)
SELECT seq, pos, trade.c, trade.s, trade.p, trade.t, trade.v FROM trades
