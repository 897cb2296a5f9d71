SELECT seq, pos, CASE WHEN c IS NOT NULL THEN coalesce(array_to_string(c, ','), '') END AS trading_condition
FROM raw_ticks
