WITH pt AS (
  SELECT p.product_id, p.product_name, p.product_category,
         count(*) AS orders_count,
         CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity,
         sum(f.sale_total_price) AS total_revenue,
         CAST(p.product_rating AS DOUBLE) AS avg_rating,
         CAST(p.product_reviews AS BIGINT) * count(*) AS total_reviews
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY p.product_id, p.product_name, p.product_category, p.product_rating, p.product_reviews
),
pairs AS (
  SELECT CAST(p.product_rating AS DOUBLE) AS x, CAST(f.sale_quantity AS DOUBLE) AS y
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  WHERE p.product_rating IS NOT NULL AND f.sale_quantity IS NOT NULL
)
SELECT 'highest_rating' AS metric, CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, product_name, product_category, total_quantity, CAST(total_revenue AS DOUBLE) AS total_revenue, avg_rating, total_reviews,
       CAST(NULL AS DOUBLE) AS rating_sales_correlation
FROM pt QUALIFY rank <= 10
UNION ALL
SELECT 'lowest_rating', CAST(row_number() OVER (ORDER BY avg_rating ASC NULLS FIRST, product_id) AS INTEGER) AS rank,
       product_id, product_name, product_category, total_quantity, CAST(total_revenue AS DOUBLE), avg_rating, total_reviews, NULL
FROM pt QUALIFY rank <= 10
UNION ALL
SELECT 'most_reviews', CAST(row_number() OVER (ORDER BY total_reviews DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, product_name, product_category, total_quantity, CAST(total_revenue AS DOUBLE), avg_rating, total_reviews, NULL
FROM pt QUALIFY rank <= 10
UNION ALL
SELECT 'rating_sales_correlation', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END
FROM pairs
