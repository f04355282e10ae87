WITH m AS (
  SELECT d.sale_year, d.sale_month, count(*) AS orders_count, CAST(coalesce(sum(f.sale_quantity), 0) AS BIGINT) AS total_quantity,
         coalesce(CAST(sum(f.sale_total_price) AS DOUBLE), 0) AS total_revenue,
         coalesce(CAST(sum(f.sale_total_price) AS DOUBLE) / NULLIF(count(f.sale_total_price), 0), 0) AS avg_order_value
  FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
  GROUP BY d.sale_year, d.sale_month
)
SELECT printf('%04d-%02d', sale_year, sale_month) AS period, CAST(sale_year AS INTEGER) AS sale_year, CAST(sale_month AS INTEGER) AS sale_month,
       orders_count, total_quantity, total_revenue, avg_order_value,
       lag(total_revenue) OVER (ORDER BY sale_year, sale_month) AS previous_period_revenue,
       total_revenue - lag(total_revenue) OVER (ORDER BY sale_year, sale_month) AS revenue_delta
FROM m
