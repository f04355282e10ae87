WITH s AS (
  SELECT s.seller_id, s.seller_first_name, s.seller_last_name, s.seller_country, count(*) AS orders_count,
         CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity, sum(f.sale_total_price) AS total_revenue,
         CAST(sum(f.sale_total_price) AS DOUBLE) / NULLIF(count(f.sale_total_price), 0) AS avg_check
  FROM fact_sales f JOIN dim_seller s ON f.seller_id = s.seller_id GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, seller_id) AS INTEGER) AS rank, seller_id, seller_first_name,
       seller_last_name, seller_country, orders_count, total_quantity, CAST(total_revenue AS DOUBLE) AS total_revenue, avg_check
FROM s QUALIFY rank <= 10
