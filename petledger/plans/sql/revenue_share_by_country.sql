WITH c AS (
  SELECT c.customer_country, count(DISTINCT c.customer_id) AS buyers, count(*) AS orders_count, sum(f.sale_total_price) AS total_revenue
  FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY c.customer_country
)
SELECT customer_country, buyers, orders_count, CAST(total_revenue AS DOUBLE) AS total_revenue,
       CAST(total_revenue AS DOUBLE) / NULLIF(CAST(sum(total_revenue) OVER () AS DOUBLE), 0) AS revenue_share
FROM c
