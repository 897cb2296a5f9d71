SELECT seq, pos, s AS symbol, p AS price, t AS trade_ms, v AS volume FROM raw_ticks
