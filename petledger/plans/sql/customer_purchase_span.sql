SELECT f.customer_id, min(d.sale_date) AS first_sale_date, max(d.sale_date) AS last_sale_date,
       CAST(max(d.sale_date) - min(d.sale_date) AS INTEGER) AS span_days, count(DISTINCT d.sale_date) AS buying_days,
       count(*) AS orders_count, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id WHERE f.customer_id IS NOT NULL GROUP BY f.customer_id
