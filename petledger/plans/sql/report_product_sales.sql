WITH pt AS (
  SELECT p.product_id, p.product_name, p.product_category,
         count(*) AS orders_count,
         CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity,
         sum(f.sale_total_price) AS total_revenue,
         CAST(p.product_rating AS DOUBLE) AS avg_rating,
         CAST(p.product_reviews AS BIGINT) * count(*) AS total_reviews
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY p.product_id, p.product_name, p.product_category, p.product_rating, p.product_reviews
)
SELECT 'top_10_products' AS metric, CAST(row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, product_name, product_category, total_quantity, CAST(total_revenue AS DOUBLE) AS total_revenue, avg_rating, total_reviews
FROM pt QUALIFY rank <= 10
UNION ALL
SELECT 'category_revenue', NULL, NULL, NULL, product_category, CAST(sum(total_quantity) AS BIGINT), CAST(sum(total_revenue) AS DOUBLE), NULL, NULL
FROM pt GROUP BY product_category
UNION ALL
SELECT 'product_rating_reviews', NULL, product_id, product_name, product_category, total_quantity, CAST(total_revenue AS DOUBLE), avg_rating, total_reviews
FROM pt
