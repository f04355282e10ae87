SELECT count(*) AS sale_rows, count(sale_total_price) AS priced_rows, CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_revenue FROM fact_sales
