SELECT product_id, product_category_name,
       coalesce(COLUMNS('_(g|cm)$'), median(COLUMNS('_(g|cm)$')) OVER ())
FROM (SELECT product_id, product_category_name,
             CASE WHEN NOT isnan(COLUMNS('_(g|cm)$')) THEN COLUMNS('_(g|cm)$') END
      FROM products)
