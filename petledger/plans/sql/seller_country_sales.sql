WITH c AS (
  SELECT s.seller_country, count(DISTINCT s.seller_id) AS sellers, count(*) AS orders_count,
         CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity, sum(f.sale_total_price) AS total_revenue,
         count(f.sale_total_price) AS priced_rows
  FROM fact_sales f JOIN dim_seller s ON f.seller_id = s.seller_id GROUP BY s.seller_country
)
SELECT seller_country, sellers, orders_count, total_quantity, CAST(total_revenue AS DOUBLE) AS total_revenue,
       CAST(total_revenue AS DOUBLE) / NULLIF(priced_rows, 0) AS avg_check,
       CAST(total_revenue AS DOUBLE) / NULLIF(CAST(sum(total_revenue) OVER () AS DOUBLE), 0) AS revenue_share
FROM c
