SELECT 'report_product_sales' AS table_name, count(*) AS row_count FROM (
WITH pt AS (
  SELECT p.product_id, p.product_name, p.product_category,
         count(*) AS orders_count,
         CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity,
         sum(f.sale_total_price) AS total_revenue,
         CAST(p.product_rating AS DOUBLE) AS avg_rating,
         CAST(p.product_reviews AS BIGINT) * count(*) AS total_reviews
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY p.product_id, p.product_name, p.product_category, p.product_rating, p.product_reviews
)
SELECT 'top_10_products' AS metric, CAST(row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, product_name, product_category, total_quantity, CAST(total_revenue AS DOUBLE) AS total_revenue, avg_rating, total_reviews
FROM pt QUALIFY rank <= 10
UNION ALL
SELECT 'category_revenue', NULL, NULL, NULL, product_category, CAST(sum(total_quantity) AS BIGINT), CAST(sum(total_revenue) AS DOUBLE), NULL, NULL
FROM pt GROUP BY product_category
UNION ALL
SELECT 'product_rating_reviews', NULL, product_id, product_name, product_category, total_quantity, CAST(total_revenue AS DOUBLE), avg_rating, total_reviews
FROM pt
) r_report_product_sales
UNION ALL
SELECT 'report_customer_sales' AS table_name, count(*) AS row_count FROM (
WITH ct AS (
  SELECT c.customer_id, c.customer_first_name, c.customer_last_name, c.customer_email, c.customer_country,
         count(*) AS orders_count, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_spent,
         CAST(sum(f.sale_total_price) AS DOUBLE) / NULLIF(count(f.sale_total_price), 0) AS avg_check
  FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
  GROUP BY ALL
)
SELECT 'top_10_customers' AS metric, CAST(row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, customer_first_name, customer_last_name, customer_email, customer_country, orders_count, total_spent, avg_check,
       CAST(NULL AS BIGINT) AS customers_count
FROM ct QUALIFY rank <= 10
UNION ALL
SELECT 'country_distribution', NULL, NULL, NULL, NULL, NULL, customer_country, NULL, NULL, NULL, count(DISTINCT customer_id)
FROM dim_customer GROUP BY customer_country
UNION ALL
SELECT 'customer_avg_check', NULL, customer_id, customer_first_name, customer_last_name, customer_email, customer_country, orders_count, total_spent, avg_check, NULL
FROM ct
) r_report_customer_sales
UNION ALL
SELECT 'report_time_sales' AS table_name, count(*) AS row_count FROM (
WITH m AS (
  SELECT d.sale_year, d.sale_month, count(*) AS orders_count, CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity,
         CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue,
         CAST(sum(f.sale_total_price) AS DOUBLE) / NULLIF(count(f.sale_total_price), 0) AS avg_order_value
  FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
  GROUP BY d.sale_year, d.sale_month
)
SELECT printf('%04d-%02d', sale_year, sale_month) AS period, CAST(sale_year AS INTEGER) AS sale_year, CAST(sale_month AS INTEGER) AS sale_month,
       orders_count, total_quantity, total_revenue, avg_order_value,
       lag(total_revenue) OVER (ORDER BY sale_year, sale_month) AS previous_period_revenue,
       total_revenue - lag(total_revenue) OVER (ORDER BY sale_year, sale_month) AS revenue_delta
FROM m
) r_report_time_sales
UNION ALL
SELECT 'report_store_sales' AS table_name, count(*) AS row_count FROM (
WITH st AS (
  SELECT s.store_id, s.store_name, s.store_city, s.store_country, count(*) AS orders_count,
         CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity, sum(f.sale_total_price) AS total_revenue,
         CAST(sum(f.sale_total_price) AS DOUBLE) / NULLIF(count(f.sale_total_price), 0) AS avg_check
  FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
  GROUP BY ALL
)
SELECT 'top_5_stores' AS metric, CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, store_id) AS INTEGER) AS rank,
       store_id, store_name, store_city, store_country, orders_count, total_quantity, CAST(total_revenue AS DOUBLE) AS total_revenue, avg_check
FROM st QUALIFY rank <= 5
UNION ALL
SELECT 'city_country_sales', NULL, NULL, NULL, store_city, store_country, CAST(sum(orders_count) AS BIGINT), CAST(sum(total_quantity) AS BIGINT), CAST(sum(total_revenue) AS DOUBLE), NULL
FROM st GROUP BY store_city, store_country
UNION ALL
SELECT 'store_avg_check', NULL, store_id, store_name, store_city, store_country, orders_count, total_quantity, CAST(total_revenue AS DOUBLE), avg_check
FROM st
) r_report_store_sales
UNION ALL
SELECT 'report_supplier_sales' AS table_name, count(*) AS row_count FROM (
WITH su AS (
  SELECT s.supplier_id, s.supplier_name, s.supplier_country, count(*) AS orders_count,
         CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity, sum(f.sale_total_price) AS total_revenue,
         CAST(sum(p.product_price) AS DOUBLE) / NULLIF(count(p.product_price), 0) AS avg_product_price
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  JOIN dim_supplier s ON p.supplier_id = s.supplier_id
  GROUP BY ALL
)
SELECT 'top_5_suppliers' AS metric, CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, supplier_id) AS INTEGER) AS rank,
       supplier_id, supplier_name, supplier_country, orders_count, total_quantity, CAST(total_revenue AS DOUBLE) AS total_revenue, avg_product_price
FROM su QUALIFY rank <= 5
UNION ALL
SELECT 'supplier_avg_price', NULL, supplier_id, supplier_name, supplier_country, orders_count, total_quantity, CAST(total_revenue AS DOUBLE), avg_product_price
FROM su
UNION ALL
SELECT 'supplier_country_sales', NULL, NULL, NULL, supplier_country, CAST(sum(orders_count) AS BIGINT), CAST(sum(total_quantity) AS BIGINT), CAST(sum(total_revenue) AS DOUBLE), NULL
FROM su GROUP BY supplier_country
) r_report_supplier_sales
UNION ALL
SELECT 'report_product_quality' AS table_name, count(*) AS row_count FROM (
WITH pt AS (
  SELECT p.product_id, p.product_name, p.product_category,
         count(*) AS orders_count,
         CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity,
         sum(f.sale_total_price) AS total_revenue,
         CAST(p.product_rating AS DOUBLE) AS avg_rating,
         CAST(p.product_reviews AS BIGINT) * count(*) AS total_reviews
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY p.product_id, p.product_name, p.product_category, p.product_rating, p.product_reviews
),
pairs AS (
  SELECT CAST(p.product_rating AS DOUBLE) AS x, CAST(f.sale_quantity AS DOUBLE) AS y
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  WHERE p.product_rating IS NOT NULL AND f.sale_quantity IS NOT NULL
)
SELECT 'highest_rating' AS metric, CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, product_name, product_category, total_quantity, CAST(total_revenue AS DOUBLE) AS total_revenue, avg_rating, total_reviews,
       CAST(NULL AS DOUBLE) AS rating_sales_correlation
FROM pt QUALIFY rank <= 10
UNION ALL
SELECT 'lowest_rating', CAST(row_number() OVER (ORDER BY avg_rating ASC NULLS FIRST, product_id) AS INTEGER) AS rank,
       product_id, product_name, product_category, total_quantity, CAST(total_revenue AS DOUBLE), avg_rating, total_reviews, NULL
FROM pt QUALIFY rank <= 10
UNION ALL
SELECT 'most_reviews', CAST(row_number() OVER (ORDER BY total_reviews DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, product_name, product_category, total_quantity, CAST(total_revenue AS DOUBLE), avg_rating, total_reviews, NULL
FROM pt QUALIFY rank <= 10
UNION ALL
SELECT 'rating_sales_correlation', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END
FROM pairs
) r_report_product_quality
