WITH offsets AS (
    SELECT
        topic,
        partition_no,
        record_offset,
        count(*) AS copies,
        record_offset - lag(record_offset) OVER (PARTITION BY topic, partition_no ORDER BY record_offset)
            AS step
    FROM topic_records
    GROUP BY topic, partition_no, record_offset
)
SELECT
    topic,
    partition_no,
    min(record_offset) AS first_offset,
    max(record_offset) + 1 AS next_offset,
    count(*) AS record_count,
    sum(copies - 1)::BIGINT AS repeated_rows,
    coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (step > 1) AS gap_count
FROM offsets
GROUP BY topic, partition_no
