SELECT product_id,
       coalesce(t.product_category_name_english, p.product_category_name) AS product_category_name,
       CASE WHEN NOT isnan(product_weight_g) THEN product_weight_g END AS product_weight_g,
       CASE WHEN NOT isnan(product_length_cm) THEN product_length_cm END AS product_length_cm,
       CASE WHEN NOT isnan(product_height_cm) THEN product_height_cm END AS product_height_cm,
       CASE WHEN NOT isnan(product_width_cm) THEN product_width_cm END AS product_width_cm
FROM products p
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
