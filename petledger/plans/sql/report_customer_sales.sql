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
