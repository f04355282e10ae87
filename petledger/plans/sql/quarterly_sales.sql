WITH q AS (
  SELECT d.sale_year, d.sale_quarter, count(*) AS orders_count, CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity,
         CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue,
         CAST(sum(f.sale_total_price) AS DOUBLE) / NULLIF(count(f.sale_total_price), 0) AS avg_order_value
  FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id GROUP BY d.sale_year, d.sale_quarter
)
SELECT printf('%04d-Q%d', sale_year, sale_quarter) AS period, CAST(sale_year AS INTEGER) AS sale_year, CAST(sale_quarter AS INTEGER) AS sale_quarter,
       orders_count, total_quantity, total_revenue, avg_order_value,
       lag(total_revenue) OVER (ORDER BY sale_year, sale_quarter) AS previous_period_revenue,
       total_revenue - lag(total_revenue) OVER (ORDER BY sale_year, sale_quarter) AS revenue_delta
FROM q
