-- Topic records as text. Bytes that are not UTF-8 are cut into sequences by their lead bytes,
-- and each sequence that does not decode becomes U+FFFD.
SELECT *, texts[1] AS message_key, texts[2] AS message_value
FROM (
    SELECT
        *,
        list_transform([record_key, record_value], lambda bytes: coalesce(
            try(decode(bytes)),
            array_to_string(list_transform(
                regexp_extract_all(
                    hex(bytes), '[CD].[89AB].|E.([89AB].){0,2}|F[0-4]([89AB].){0,3}|..'
                ),
                lambda part: coalesce(try(decode(unhex(part))), chr(65533))
            ), '')
        )) AS texts
    FROM topic_records
)
