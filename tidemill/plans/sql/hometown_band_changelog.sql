WITH placed AS (
    SELECT batch_no, band_id, max(max({'line_id': line_id, 'town': hometown})) OVER history AS now
    FROM parsed_bands
    WHERE band_id IS NOT NULL
    GROUP BY batch_no, band_id
    WINDOW history AS (PARTITION BY band_id ORDER BY batch_no)
), moves AS (
    SELECT batch_no, now, lag(now) OVER (PARTITION BY band_id ORDER BY batch_no) AS earlier
    FROM placed
    QUALIFY earlier IS NULL OR now.town IS DISTINCT FROM struct_extract(earlier, 'town')
), steps AS (
    SELECT batch_no, now.town AS hometown, 1 AS step FROM moves
    UNION ALL SELECT batch_no, earlier.town, -1 FROM moves WHERE earlier IS NOT NULL
)
SELECT
    batch_no,
    hometown,
    count(*) FILTER (step = 1) AS bands_added,
    count(*) FILTER (step = -1) AS bands_removed,
    (sum(sum(step)) OVER (PARTITION BY hometown ORDER BY batch_no))::BIGINT AS band_count
FROM steps
GROUP BY batch_no, hometown
