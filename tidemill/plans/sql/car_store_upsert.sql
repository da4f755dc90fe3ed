SELECT car_name, horsepower, line_id
FROM parsed_cars
WHERE car_name <> ''
QUALIFY row_number() OVER (PARTITION BY car_name ORDER BY line_id DESC) = 1
