WITH openings AS (
    SELECT *
    FROM parsed_bands
    WHERE band_id IS NOT NULL
    QUALIFY (band_name, hometown, formed_year) IS DISTINCT FROM
        lag((band_name, hometown, formed_year)) OVER (PARTITION BY band_id ORDER BY received_at, line_id)
)
SELECT
    band_id,
    (row_number() OVER in_order)::INTEGER AS version_no,
    band_name,
    hometown,
    formed_year,
    received_at AS valid_from,
    lead(received_at) OVER in_order AS valid_to
FROM openings
WINDOW in_order AS (PARTITION BY band_id ORDER BY received_at, line_id)
