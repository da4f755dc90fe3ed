SELECT
    count(number) AS number_count,
    sum(number)::BIGINT AS number_sum,
    min(number) AS number_min,
    max(number) AS number_max,
    avg(number) AS number_mean
FROM text_numbers
