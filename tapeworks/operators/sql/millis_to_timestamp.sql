SELECT seq, pos, t, epoch_ms(CASE WHEN t BETWEEN -62135596800000 AND 253402300799999 THEN t END) AS trade_ts
FROM raw_ticks
