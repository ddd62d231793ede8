SELECT image_id, 1 AS channels, 28 AS height, 28 AS width,
       list_transform(pixels, lambda pixel: ((pixel::DOUBLE / 255 - 0.1307) / 0.3081)::FLOAT) AS pixels, digit
FROM {{valid_images}}
