SELECT car_name, horsepower
FROM parsed_cars
WHERE car_name IS NOT NULL
