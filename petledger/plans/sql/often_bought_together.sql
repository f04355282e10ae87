WITH items AS (
  SELECT DISTINCT customer_id, date_id, product_id FROM fact_sales
  WHERE customer_id IS NOT NULL AND date_id IS NOT NULL AND product_id IS NOT NULL
),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS shared_baskets
  FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.date_id = b.date_id AND a.product_id <> b.product_id GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_baskets DESC, companion_id) AS rank FROM pairs)
SELECT product_id, CAST(rank AS INTEGER) AS rank, companion_id, shared_baskets, held.product_baskets,
       shared_baskets / CAST(held.product_baskets AS DOUBLE) AS share
FROM ranked JOIN (SELECT product_id, count(*) AS product_baskets FROM items GROUP BY 1) held USING (product_id) WHERE rank <= 5
