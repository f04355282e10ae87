SELECT CAST(isodow(d.sale_date) AS INTEGER) AS weekday, strftime(d.sale_date, '%A') AS weekday_name, count(*) AS orders_count,
       CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue,
       CAST(sum(f.sale_total_price) AS DOUBLE) / NULLIF(count(f.sale_total_price), 0) AS avg_order_value
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id GROUP BY ALL
