SELECT 'fact_sales' AS table_name, count(*) AS row_count FROM fact_sales
UNION ALL
SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM dim_customer
UNION ALL
SELECT 'dim_seller' AS table_name, count(*) AS row_count FROM dim_seller
UNION ALL
SELECT 'dim_product' AS table_name, count(*) AS row_count FROM dim_product
UNION ALL
SELECT 'dim_store' AS table_name, count(*) AS row_count FROM dim_store
UNION ALL
SELECT 'dim_supplier' AS table_name, count(*) AS row_count FROM dim_supplier
UNION ALL
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
