SELECT msg_partition, lag(msg_offset) OVER by_offset + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER by_offset - 1 AS n_missing,
    lag(msg_timestamp) OVER by_offset AS before_at, msg_timestamp AS after_at
FROM topic_records
WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY n_missing > 0
