WITH sales AS (
  SELECT f.customer_id, year(d.sale_date) * 12 + month(d.sale_date) - 1 AS month, f.sale_total_price
  FROM fact_sales f JOIN dim_date d USING (date_id) WHERE f.customer_id IS NOT NULL
),
firsts AS (SELECT customer_id, min(month) AS first FROM sales GROUP BY 1)
SELECT printf('%04d-%02d', first // 12, first % 12 + 1) AS cohort, CAST(month - first AS INTEGER) AS months_since,
       (SELECT count(*) FROM firsts o WHERE o.first = f.first) AS cohort_size, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) / CAST((SELECT count(*) FROM firsts o WHERE o.first = f.first) AS DOUBLE) AS retention,
       CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS revenue
FROM sales JOIN firsts f USING (customer_id) GROUP BY first, month
