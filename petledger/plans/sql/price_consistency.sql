SELECT f.sale_id, f.product_id, f.sale_quantity, p.product_price,
       CAST(f.sale_quantity * p.product_price AS DECIMAL(23,2)) AS expected_total, f.sale_total_price,
       CAST(f.sale_total_price - f.sale_quantity * p.product_price AS DECIMAL(24,2)) AS difference
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
WHERE f.sale_quantity IS NOT NULL AND f.sale_total_price IS NOT NULL AND p.product_price IS NOT NULL
  AND f.sale_total_price <> f.sale_quantity * p.product_price
