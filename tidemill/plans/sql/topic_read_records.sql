SELECT record_key, record_value, topic, partition_no, record_offset, record_time, time_type
FROM topic_records
WHERE topic = 'training'
