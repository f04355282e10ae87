WITH s AS (
  SELECT s.store_id, s.store_name, sum(f.sale_total_price) AS rev
  FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id GROUP BY ALL HAVING sum(f.sale_total_price) IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (ORDER BY rev DESC, store_id) AS rk,
         sum(rev) OVER (ORDER BY rev DESC, store_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         sum(rev) OVER () AS tot
  FROM s
)
SELECT CAST(rk AS INTEGER) AS rank, store_id, store_name, CAST(rev AS DOUBLE) AS total_revenue,
       CAST(run AS DOUBLE) / NULLIF(CAST(tot AS DOUBLE), 0) AS cumulative_share,
       coalesce(CAST(run - rev AS DOUBLE) / NULLIF(CAST(tot AS DOUBLE), 0), 0) < 0.8 AS in_top_80
FROM r
