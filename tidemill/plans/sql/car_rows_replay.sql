SELECT
    car_id,
    dense_rank() OVER (ORDER BY batch_no) - 1 AS micro_batch,
    car_name, miles_per_gallon, cylinders, displacement, horsepower, weight_in_lbs, acceleration,
    model_year, origin
FROM cars
