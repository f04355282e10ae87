WITH p AS (SELECT product_id, count(*) AS n FROM fact_sales GROUP BY product_id), t AS (SELECT count(*) AS total FROM fact_sales)
SELECT product_id, CAST(n AS DOUBLE) AS sales_estimate, n / total AS share_estimate FROM p, t
WHERE product_id IS NOT NULL AND n >= total * 0.01
