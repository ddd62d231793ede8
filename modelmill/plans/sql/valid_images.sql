-- The flat rows that hold a whole image, with their digit if they have one.
SELECT *, if(regexp_full_match(digit_text, ' *[0-9] *'), try_cast(digit_text AS INT), NULL) AS digit
FROM digit_rows
WHERE len(pixels) = 784 AND list_count(pixels) = 784 AND list_min(pixels) >= 0 AND list_max(pixels) <= 255
