SELECT car_name, horsepower
FROM parsed_cars
