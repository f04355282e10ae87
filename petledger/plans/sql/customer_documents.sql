WITH months AS (
  SELECT f.customer_id, strftime(d.sale_date, '%Y-%m') AS period, count(*) AS orders_count, CAST(sum(f.sale_total_price) AS DECIMAL(22,2)) AS total_spent
  FROM fact_sales f JOIN dim_date d USING (date_id) GROUP BY ALL
),
counted AS (
  SELECT f.customer_id, p.product_id, p.product_name, count(*) AS orders_count FROM fact_sales f JOIN dim_product p USING (product_id) GROUP BY ALL
),
favourites AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY orders_count DESC, product_id) AS place FROM counted)
SELECT c.customer_id, c.customer_first_name, c.customer_last_name, c.customer_email, c.customer_country,
       coalesce(a.orders_count, 0) AS orders_count, a.total_spent,
       coalesce(m.months, []) AS months,
       coalesce(t.top_products, []) AS top_products
FROM dim_customer c
LEFT JOIN (SELECT customer_id, count(*) AS orders_count, CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_spent
           FROM fact_sales GROUP BY 1) a ON a.customer_id = c.customer_id
LEFT JOIN (SELECT customer_id, list({'period': period, 'orders_count': orders_count, 'total_spent': total_spent} ORDER BY period) AS months
           FROM months GROUP BY 1) m ON m.customer_id = c.customer_id
LEFT JOIN (SELECT customer_id, list({'product_id': product_id, 'product_name': product_name, 'orders_count': orders_count} ORDER BY place) AS top_products
           FROM favourites WHERE place <= 5 GROUP BY 1) t ON t.customer_id = c.customer_id
WHERE c.customer_id IS NOT NULL
