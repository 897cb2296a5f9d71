WITH records AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_timestamp, coalesce(octet_length(msg_value), 0) AS size
    FROM topic_records
), rated AS (
    SELECT *, count(*) OVER (PARTITION BY msg_partition, date_trunc('second', msg_timestamp)) AS in_second,
        count(*) OVER (PARTITION BY date_trunc('hour', msg_timestamp)) AS in_hour
    FROM records
)
SELECT date_trunc('hour', msg_timestamp) AS hour_start, msg_partition, count(*) AS n_records,
    sum(size)::BIGINT AS n_bytes, max(size) AS max_bytes, max(in_second) AS peak_per_second,
    count(*) / max(in_hour) AS record_share
FROM rated GROUP BY ALL
