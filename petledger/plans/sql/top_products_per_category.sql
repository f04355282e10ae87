WITH t AS (
  SELECT p.product_id, p.product_name, p.product_category, sum(f.sale_total_price) AS total_revenue,
         CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY ALL
)
SELECT product_category, CAST(row_number() OVER (PARTITION BY product_category ORDER BY total_revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, product_name, CAST(total_revenue AS DOUBLE) AS total_revenue, total_quantity
FROM t QUALIFY rank <= 3
