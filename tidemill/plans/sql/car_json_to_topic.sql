SELECT
    'carsHistory' AS topic,
    car_name AS message_key,
    '{' || concat_ws(
        ',',
        '"Name":' || to_json(car_name),
        '"Cylinders":' || cylinders,
        '"Horsepower":' || horsepower
    ) || '}' AS message_value
FROM parsed_cars
