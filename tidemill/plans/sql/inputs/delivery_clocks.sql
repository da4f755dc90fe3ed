-- Per delivery of timed lines, the greatest event time in milliseconds as of several moments.
SELECT
    batch_no,
    max(latest) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
        AS two_before_ms,
    max(latest) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS before_ms,
    max(latest) OVER (ORDER BY batch_no) AS after_ms,
    max(latest) OVER () AS final_ms
FROM (SELECT batch_no, max(created_ms) AS latest FROM parsed_timed_lines GROUP BY batch_no)
