WITH findings AS (
    SELECT
        line_id,
        doc,
        concat_ws(
            ',',
            if(acceleration IS NULL AND json_type(doc, '$.Acceleration') <> 'NULL', 'Acceleration', NULL),
            if(cylinders IS NULL AND json_type(doc, '$.Cylinders') <> 'NULL', 'Cylinders', NULL),
            if(displacement IS NULL AND json_type(doc, '$.Displacement') <> 'NULL', 'Displacement', NULL),
            if(horsepower IS NULL AND json_type(doc, '$.Horsepower') <> 'NULL', 'Horsepower', NULL),
            if(miles_per_gallon IS NULL AND json_type(doc, '$.Miles_per_Gallon') <> 'NULL', 'Miles_per_Gallon', NULL),
            if(weight_in_lbs IS NULL AND json_type(doc, '$.Weight_in_lbs') <> 'NULL', 'Weight_in_lbs', NULL)
        ) AS mistyped,
        concat_ws(
            ',',
            if(car_name IS NULL, 'Name', NULL),
            if(origin IS NULL, 'Origin', NULL),
            if(model_year IS NULL, 'Year', NULL)
        ) AS missing
    FROM parsed_cars
)
SELECT
    line_id,
    CASE
        WHEN findings.line_id IS NULL THEN 'blank'
        WHEN doc IS NULL THEN 'malformed'
        WHEN mistyped <> '' THEN 'mistyped'
        WHEN missing <> '' THEN 'incomplete'
        ELSE 'ok'
    END AS status,
    CASE status WHEN 'mistyped' THEN mistyped WHEN 'incomplete' THEN missing END AS bad_fields
FROM car_lines
LEFT JOIN findings USING (line_id)
