WITH m AS (
  SELECT d.sale_year, d.sale_month, sum(f.sale_total_price) AS rev FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id GROUP BY ALL
)
SELECT printf('%04d-%02d', sale_year, sale_month) AS period, CAST(rev AS DOUBLE) AS total_revenue,
       CAST(sum(rev) OVER (ORDER BY sale_year, sale_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_revenue,
       CAST(sum(rev) OVER (PARTITION BY sale_year ORDER BY sale_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS year_to_date_revenue
FROM m
