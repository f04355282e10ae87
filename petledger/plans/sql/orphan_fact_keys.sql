SELECT 'fact_sales.date_id' AS link, count(*) AS rows, count(*) FILTER (WHERE s.date_id IS NULL) AS null_rows, count(*) FILTER (WHERE s.date_id IS NOT NULL AND s.date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL)) AS unmatched_rows, count(*) FILTER (WHERE s.date_id IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL)) AS matched_rows FROM fact_sales s
UNION ALL
SELECT 'fact_sales.customer_id' AS link, count(*) AS rows, count(*) FILTER (WHERE s.customer_id IS NULL) AS null_rows, count(*) FILTER (WHERE s.customer_id IS NOT NULL AND s.customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)) AS unmatched_rows, count(*) FILTER (WHERE s.customer_id IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)) AS matched_rows FROM fact_sales s
UNION ALL
SELECT 'fact_sales.seller_id' AS link, count(*) AS rows, count(*) FILTER (WHERE s.seller_id IS NULL) AS null_rows, count(*) FILTER (WHERE s.seller_id IS NOT NULL AND s.seller_id NOT IN (SELECT seller_id FROM dim_seller WHERE seller_id IS NOT NULL)) AS unmatched_rows, count(*) FILTER (WHERE s.seller_id IN (SELECT seller_id FROM dim_seller WHERE seller_id IS NOT NULL)) AS matched_rows FROM fact_sales s
UNION ALL
SELECT 'fact_sales.product_id' AS link, count(*) AS rows, count(*) FILTER (WHERE s.product_id IS NULL) AS null_rows, count(*) FILTER (WHERE s.product_id IS NOT NULL AND s.product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)) AS unmatched_rows, count(*) FILTER (WHERE s.product_id IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)) AS matched_rows FROM fact_sales s
UNION ALL
SELECT 'fact_sales.store_id' AS link, count(*) AS rows, count(*) FILTER (WHERE s.store_id IS NULL) AS null_rows, count(*) FILTER (WHERE s.store_id IS NOT NULL AND s.store_id NOT IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL)) AS unmatched_rows, count(*) FILTER (WHERE s.store_id IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL)) AS matched_rows FROM fact_sales s
UNION ALL
SELECT 'dim_product.supplier_id' AS link, count(*) AS rows, count(*) FILTER (WHERE s.supplier_id IS NULL) AS null_rows, count(*) FILTER (WHERE s.supplier_id IS NOT NULL AND s.supplier_id NOT IN (SELECT supplier_id FROM dim_supplier WHERE supplier_id IS NOT NULL)) AS unmatched_rows, count(*) FILTER (WHERE s.supplier_id IN (SELECT supplier_id FROM dim_supplier WHERE supplier_id IS NOT NULL)) AS matched_rows FROM dim_product s
