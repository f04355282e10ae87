WITH w AS (
  SELECT customer_country AS written FROM sale_file_rows UNION ALL SELECT seller_country FROM sale_file_rows
  UNION ALL SELECT store_country FROM sale_file_rows UNION ALL SELECT supplier_country FROM sale_file_rows
), c AS (
  SELECT lower(regexp_replace(written, '^\s+|\s+$', '', 'g')) AS normal_form, written, count(*) AS lines FROM w WHERE written IS NOT NULL GROUP BY written
)
SELECT normal_form, written, lines FROM c QUALIFY count(*) OVER (PARTITION BY normal_form) >= 2
