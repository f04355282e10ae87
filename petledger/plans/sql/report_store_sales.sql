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
