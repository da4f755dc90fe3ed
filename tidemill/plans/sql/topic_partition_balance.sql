WITH keys AS (
    SELECT
        topic,
        partition_no,
        message_key,
        count(*) AS records,
        sum(coalesce(octet_length(record_key), 0) + coalesce(octet_length(record_value), 0)) AS bytes
    FROM decoded_records
    GROUP BY topic, partition_no, message_key
)
SELECT
    topic,
    partition_no,
    sum(records)::BIGINT AS record_count,
    sum(bytes)::BIGINT AS payload_bytes,
    record_count / sum(record_count) OVER (PARTITION BY topic) AS topic_share,
    count(message_key) AS key_count,
    any_value(message_key ORDER BY records DESC, message_key) AS busiest_key,
    max(records) FILTER (message_key IS NOT NULL) AS busiest_key_records
FROM keys
GROUP BY topic, partition_no
