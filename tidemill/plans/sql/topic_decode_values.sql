SELECT topic, message_value AS new_value
FROM decoded_records
WHERE topic = 'training'
