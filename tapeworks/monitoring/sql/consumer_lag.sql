WITH latest AS (
    SELECT group_name, msg_partition, next_offset AS committed_offset FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, msg_partition ORDER BY committed_at DESC, commit_id DESC) = 1
), records AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_timestamp,
        max(msg_offset) OVER (PARTITION BY msg_partition) + 1 AS end_offset
    FROM topic_records
), per_group AS (
    SELECT *, unnest((SELECT list(DISTINCT group_name) FROM offset_commits)) AS group_name FROM records
), marked AS (
    SELECT *, committed_offset IS NULL OR committed_offset > end_offset OR msg_offset >= committed_offset AS unread
    FROM per_group LEFT JOIN latest USING (group_name, msg_partition)
)
SELECT group_name, msg_partition, committed_offset, end_offset, count(*) FILTER (unread) AS n_unread,
    min(msg_timestamp) FILTER (unread) AS oldest_unread_at
FROM marked GROUP BY ALL
