-- uses: translate_categories
WITH by_category AS (
    SELECT product_category_name, median(COLUMNS('_(g|cm)$')) FROM translate_categories GROUP BY 1
), filled AS (
    SELECT product_id, p.product_category_name,
           coalesce(p.product_weight_g, c.product_weight_g, median(p.product_weight_g) OVER ())
               AS product_weight_g,
           coalesce(p.product_length_cm, c.product_length_cm, median(p.product_length_cm) OVER ())
               AS product_length_cm,
           coalesce(p.product_height_cm, c.product_height_cm, median(p.product_height_cm) OVER ())
               AS product_height_cm,
           coalesce(p.product_width_cm, c.product_width_cm, median(p.product_width_cm) OVER ())
               AS product_width_cm,
           list_count([p.product_weight_g, p.product_length_cm, p.product_height_cm,
                       p.product_width_cm]) AS observed
    FROM translate_categories p
    LEFT JOIN by_category c ON c.product_category_name = p.product_category_name
)
SELECT * EXCLUDE (observed),
       (list_count([product_weight_g, product_length_cm, product_height_cm, product_width_cm])
        - observed)::INTEGER AS filled_values
FROM filled
