WITH c AS (
  SELECT d.sale_year, d.sale_month, p.product_category, count(*) AS orders_count,
         CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity, sum(f.sale_total_price) AS total_revenue
  FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY ALL
)
SELECT printf('%04d-%02d', sale_year, sale_month) AS period, product_category, orders_count, total_quantity,
       CAST(total_revenue AS DOUBLE) AS total_revenue,
       CAST(total_revenue AS DOUBLE) / NULLIF(CAST(sum(total_revenue) OVER (PARTITION BY sale_year, sale_month) AS DOUBLE), 0) AS category_share
FROM c
