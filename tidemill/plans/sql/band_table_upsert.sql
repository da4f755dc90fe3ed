SELECT
    band_id,
    band_name,
    hometown,
    formed_year,
    CASE
        WHEN line_id IS NULL THEN 'kept'
        WHEN band_id IN (SELECT band_id FROM bands) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM (SELECT * FROM bands UNION ALL BY NAME SELECT * FROM parsed_bands)
WHERE band_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY band_id
    ORDER BY line_id DESC NULLS LAST, band_name NULLS LAST, hometown NULLS LAST, formed_year NULLS LAST
) = 1
