WITH rejects AS (
WITH rawn AS (
  SELECT
    *,
    CAST(row_number() OVER (ORDER BY source_file NULLS FIRST, CASE WHEN regexp_full_match(id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS BIGINT) END NULLS FIRST, id NULLS FIRST, customer_first_name NULLS FIRST, customer_last_name NULLS FIRST, customer_age NULLS FIRST, customer_email NULLS FIRST, customer_country NULLS FIRST, customer_postal_code NULLS FIRST, customer_pet_type NULLS FIRST, customer_pet_name NULLS FIRST, customer_pet_breed NULLS FIRST, seller_first_name NULLS FIRST, seller_last_name NULLS FIRST, seller_email NULLS FIRST, seller_country NULLS FIRST, seller_postal_code NULLS FIRST, product_name NULLS FIRST, product_category NULLS FIRST, product_price NULLS FIRST, product_quantity NULLS FIRST, sale_date NULLS FIRST, sale_customer_id NULLS FIRST, sale_seller_id NULLS FIRST, sale_product_id NULLS FIRST, sale_quantity NULLS FIRST, sale_total_price NULLS FIRST, store_name NULLS FIRST, store_location NULLS FIRST, store_city NULLS FIRST, store_state NULLS FIRST, store_country NULLS FIRST, store_phone NULLS FIRST, store_email NULLS FIRST, pet_category NULLS FIRST, product_weight NULLS FIRST, product_color NULLS FIRST, product_size NULLS FIRST, product_brand NULLS FIRST, product_material NULLS FIRST, product_description NULLS FIRST, product_rating NULLS FIRST, product_reviews NULLS FIRST, product_release_date NULLS FIRST, product_expiry_date NULLS FIRST, supplier_name NULLS FIRST, supplier_contact NULLS FIRST, supplier_email NULLS FIRST, supplier_phone NULLS FIRST, supplier_address NULLS FIRST, supplier_city NULLS FIRST, supplier_country NULLS FIRST) AS BIGINT) AS source_row_number
  FROM sale_file_rows
)
SELECT source_file, source_row_number, 'id' AS column_name, id AS raw_value FROM rawn WHERE id IS NOT NULL AND NOT regexp_full_match(id, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS BIGINT) END) IS NULL
UNION ALL
SELECT source_file, source_row_number, 'customer_age' AS column_name, customer_age AS raw_value FROM rawn WHERE customer_age IS NOT NULL AND NOT regexp_full_match(customer_age, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(customer_age, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(customer_age, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS INTEGER) END) IS NULL
UNION ALL
SELECT source_file, source_row_number, 'product_price' AS column_name, product_price AS raw_value FROM rawn WHERE product_price IS NOT NULL AND NOT regexp_full_match(product_price, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(product_price, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(product_price, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1) AS DECIMAL(12,2)) END) IS NULL
UNION ALL
SELECT source_file, source_row_number, 'product_quantity' AS column_name, product_quantity AS raw_value FROM rawn WHERE product_quantity IS NOT NULL AND NOT regexp_full_match(product_quantity, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(product_quantity, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(product_quantity, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS INTEGER) END) IS NULL
UNION ALL
SELECT source_file, source_row_number, 'sale_date' AS column_name, sale_date AS raw_value FROM rawn WHERE sale_date IS NOT NULL AND NOT regexp_full_match(sale_date, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END) IS NULL
UNION ALL
SELECT source_file, source_row_number, 'sale_customer_id' AS column_name, sale_customer_id AS raw_value FROM rawn WHERE sale_customer_id IS NOT NULL AND NOT regexp_full_match(sale_customer_id, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(sale_customer_id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(sale_customer_id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS BIGINT) END) IS NULL
UNION ALL
SELECT source_file, source_row_number, 'sale_seller_id' AS column_name, sale_seller_id AS raw_value FROM rawn WHERE sale_seller_id IS NOT NULL AND NOT regexp_full_match(sale_seller_id, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(sale_seller_id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(sale_seller_id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS BIGINT) END) IS NULL
UNION ALL
SELECT source_file, source_row_number, 'sale_product_id' AS column_name, sale_product_id AS raw_value FROM rawn WHERE sale_product_id IS NOT NULL AND NOT regexp_full_match(sale_product_id, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(sale_product_id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(sale_product_id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS BIGINT) END) IS NULL
UNION ALL
SELECT source_file, source_row_number, 'sale_quantity' AS column_name, sale_quantity AS raw_value FROM rawn WHERE sale_quantity IS NOT NULL AND NOT regexp_full_match(sale_quantity, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(sale_quantity, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(sale_quantity, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS INTEGER) END) IS NULL
UNION ALL
SELECT source_file, source_row_number, 'sale_total_price' AS column_name, sale_total_price AS raw_value FROM rawn WHERE sale_total_price IS NOT NULL AND NOT regexp_full_match(sale_total_price, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(sale_total_price, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(sale_total_price, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1) AS DECIMAL(12,2)) END) IS NULL
UNION ALL
SELECT source_file, source_row_number, 'product_weight' AS column_name, product_weight AS raw_value FROM rawn WHERE product_weight IS NOT NULL AND NOT regexp_full_match(product_weight, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(product_weight, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(product_weight, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1) AS DECIMAL(12,2)) END) IS NULL
UNION ALL
SELECT source_file, source_row_number, 'product_rating' AS column_name, product_rating AS raw_value FROM rawn WHERE product_rating IS NOT NULL AND NOT regexp_full_match(product_rating, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(product_rating, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(product_rating, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1) AS DECIMAL(3,1)) END) IS NULL
UNION ALL
SELECT source_file, source_row_number, 'product_reviews' AS column_name, product_reviews AS raw_value FROM rawn WHERE product_reviews IS NOT NULL AND NOT regexp_full_match(product_reviews, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(product_reviews, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(product_reviews, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS INTEGER) END) IS NULL
UNION ALL
SELECT source_file, source_row_number, 'product_release_date' AS column_name, product_release_date AS raw_value FROM rawn WHERE product_release_date IS NOT NULL AND NOT regexp_full_match(product_release_date, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(product_release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(product_release_date, '%m/%d/%Y') AS DATE) END) IS NULL
UNION ALL
SELECT source_file, source_row_number, 'product_expiry_date' AS column_name, product_expiry_date AS raw_value FROM rawn WHERE product_expiry_date IS NOT NULL AND NOT regexp_full_match(product_expiry_date, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(product_expiry_date, '%m/%d/%Y') AS DATE) END) IS NULL
)
SELECT r.source_file, min(r.file_modified_at) AS file_modified_at, count(*) AS lines, count(*) AS typed_lines,
       coalesce(any_value(j.n), 0) AS rejected_cells
FROM sale_file_rows r LEFT JOIN (SELECT source_file, count(*) AS n FROM rejects GROUP BY source_file) j USING (source_file)
GROUP BY r.source_file
