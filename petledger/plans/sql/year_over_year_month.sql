WITH m AS (
  SELECT d.sale_year, d.sale_month, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue
  FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id GROUP BY ALL
)
SELECT CAST(a.sale_year AS INTEGER) AS sale_year, CAST(a.sale_month AS INTEGER) AS sale_month, a.total_revenue,
       b.total_revenue AS last_year_revenue,
       CASE WHEN b.total_revenue <> 0 THEN a.total_revenue / b.total_revenue - 1 END AS growth
FROM m a LEFT JOIN m b ON b.sale_year = a.sale_year - 1 AND b.sale_month = a.sale_month
