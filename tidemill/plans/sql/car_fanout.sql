SELECT
    unnest(['table', 'store', 'topic']) AS target,
    batch_no,
    count(*) AS row_count,
    count(car_name) AS named_rows,
    sum(horsepower)::BIGINT AS horsepower_sum
FROM parsed_cars
GROUP BY batch_no
