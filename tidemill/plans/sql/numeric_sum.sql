SELECT sum(number)::BIGINT AS sum_of_input_numbers
FROM text_numbers
