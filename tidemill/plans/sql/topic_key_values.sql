SELECT message_key, message_value
FROM decoded_records
WHERE topic = 'bigdata'
