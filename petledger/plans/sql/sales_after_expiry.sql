SELECT f.sale_id, f.product_id, d.sale_date, p.product_expiry_date, CAST(d.sale_date - p.product_expiry_date AS INTEGER) AS days_after
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id JOIN dim_date d ON f.date_id = d.date_id
WHERE p.product_expiry_date IS NOT NULL AND d.sale_date > p.product_expiry_date
