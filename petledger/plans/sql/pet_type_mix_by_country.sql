WITH per AS (
  SELECT customer_id, sum(sale_total_price) AS rev FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT c.customer_country, c.customer_pet_type, count(DISTINCT c.customer_id) AS customers,
       count(DISTINCT CASE WHEN per.customer_id IS NOT NULL THEN c.customer_id END) AS buyers,
       CAST(sum(per.rev) AS DOUBLE) AS total_revenue
FROM dim_customer c LEFT JOIN per ON c.customer_id = per.customer_id
WHERE c.customer_id IS NOT NULL
GROUP BY c.customer_country, c.customer_pet_type
