WITH cm AS (
  SELECT f.customer_id, d.sale_year, d.sale_month, sum(f.sale_total_price) AS revenue
  FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id WHERE f.customer_id IS NOT NULL GROUP BY ALL
), firsts AS (
  SELECT customer_id, min(sale_year * 12 + sale_month) AS fi FROM cm GROUP BY customer_id
)
SELECT printf('%04d-%02d', sale_year, sale_month) AS period, count(*) AS buyers,
       count(*) FILTER (WHERE sale_year * 12 + sale_month = fi) AS new_buyers,
       count(*) FILTER (WHERE sale_year * 12 + sale_month <> fi) AS returning_buyers,
       CAST(sum(revenue) FILTER (WHERE sale_year * 12 + sale_month = fi) AS DOUBLE) AS new_buyer_revenue
FROM cm JOIN firsts USING (customer_id) GROUP BY sale_year, sale_month
