WITH takeovers AS (
    SELECT
        *,
        (item, window_start - INTERVAL 1 HOUR) IS DISTINCT FROM
            lag((item, window_start)) OVER (ORDER BY window_start) AS takes_over
    FROM window_leaders
)
SELECT
    min(window_start) AS first_window_start,
    max(window_start) AS last_window_start,
    item,
    count(*) AS window_count,
    max(total_quantity) AS peak_quantity
FROM (SELECT *, count_if(takes_over) OVER (ORDER BY window_start) AS reign FROM takeovers)
GROUP BY reign, item
