SELECT
    car_name, miles_per_gallon, cylinders, displacement, horsepower, weight_in_lbs, acceleration,
    model_year, origin
FROM parsed_cars
