WITH su AS (
  SELECT s.supplier_id, s.supplier_name, s.supplier_country, count(*) AS orders_count,
         CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity, sum(f.sale_total_price) AS total_revenue,
         CAST(sum(p.product_price) AS DOUBLE) / NULLIF(count(p.product_price), 0) AS avg_product_price
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  JOIN dim_supplier s ON p.supplier_id = s.supplier_id
  GROUP BY ALL
)
SELECT 'top_5_suppliers' AS metric, CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, supplier_id) AS INTEGER) AS rank,
       supplier_id, supplier_name, supplier_country, orders_count, total_quantity, CAST(total_revenue AS DOUBLE) AS total_revenue, avg_product_price
FROM su QUALIFY rank <= 5
UNION ALL
SELECT 'supplier_avg_price', NULL, supplier_id, supplier_name, supplier_country, orders_count, total_quantity, CAST(total_revenue AS DOUBLE), avg_product_price
FROM su
UNION ALL
SELECT 'supplier_country_sales', NULL, NULL, NULL, supplier_country, CAST(sum(orders_count) AS BIGINT), CAST(sum(total_quantity) AS BIGINT), CAST(sum(total_revenue) AS DOUBLE), NULL
FROM su GROUP BY supplier_country
