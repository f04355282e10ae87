SELECT 'BOUGHT' AS relation, f.customer_id AS from_id, f.product_id AS to_id, count(f.sale_id) AS sales_count, CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity, CAST(sum(f.sale_total_price) AS DECIMAL(22,2)) AS total_revenue
FROM fact_sales f WHERE f.customer_id IN (SELECT customer_id FROM dim_customer) AND f.product_id IN (SELECT product_id FROM dim_product) GROUP BY ALL
UNION ALL
SELECT 'SOLD', f.store_id, f.product_id, count(f.sale_id) AS sales_count, CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity, CAST(sum(f.sale_total_price) AS DECIMAL(22,2)) AS total_revenue
FROM fact_sales f WHERE f.store_id IN (SELECT store_id FROM dim_store) AND f.product_id IN (SELECT product_id FROM dim_product) GROUP BY ALL
UNION ALL
SELECT 'SUPPLIES', p.supplier_id, p.product_id, count(f.sale_id) AS sales_count, CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity, CAST(sum(f.sale_total_price) AS DECIMAL(22,2)) AS total_revenue
FROM dim_product p LEFT JOIN fact_sales f ON f.product_id = p.product_id
WHERE p.product_id IS NOT NULL AND p.supplier_id IN (SELECT supplier_id FROM dim_supplier) GROUP BY ALL
