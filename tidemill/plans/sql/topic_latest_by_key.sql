SELECT topic, message_key, message_value, record_time, partition_no, record_offset
FROM decoded_records
WHERE message_key IS NOT NULL
QUALIFY message_value IS NOT NULL AND row_number() OVER (
    PARTITION BY topic, message_key
    ORDER BY record_time DESC, partition_no DESC, record_offset DESC
) = 1
