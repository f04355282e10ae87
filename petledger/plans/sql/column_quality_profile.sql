SELECT 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(id, '[ \t\n\x0B\f\r]*')) AS blank_cells, count(*) FILTER (WHERE id IS NOT NULL AND NOT regexp_full_match(id, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS BIGINT) END) IS NULL) AS rejected_cells, count(DISTINCT id) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'customer_first_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_first_name IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(customer_first_name, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT customer_first_name) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'customer_last_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_last_name IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(customer_last_name, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT customer_last_name) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'customer_age' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_age IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(customer_age, '[ \t\n\x0B\f\r]*')) AS blank_cells, count(*) FILTER (WHERE customer_age IS NOT NULL AND NOT regexp_full_match(customer_age, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(customer_age, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(customer_age, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS INTEGER) END) IS NULL) AS rejected_cells, count(DISTINCT customer_age) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'customer_email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_email IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(customer_email, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT customer_email) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'customer_country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_country IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(customer_country, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT customer_country) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'customer_postal_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_postal_code IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(customer_postal_code, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT customer_postal_code) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'customer_pet_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_pet_type IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(customer_pet_type, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT customer_pet_type) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'customer_pet_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_pet_name IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(customer_pet_name, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT customer_pet_name) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'customer_pet_breed' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_pet_breed IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(customer_pet_breed, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT customer_pet_breed) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'seller_first_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE seller_first_name IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(seller_first_name, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT seller_first_name) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'seller_last_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE seller_last_name IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(seller_last_name, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT seller_last_name) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'seller_email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE seller_email IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(seller_email, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT seller_email) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'seller_country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE seller_country IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(seller_country, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT seller_country) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'seller_postal_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE seller_postal_code IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(seller_postal_code, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT seller_postal_code) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'product_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_name IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(product_name, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT product_name) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'product_category' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_category IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(product_category, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT product_category) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'product_price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_price IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(product_price, '[ \t\n\x0B\f\r]*')) AS blank_cells, count(*) FILTER (WHERE product_price IS NOT NULL AND NOT regexp_full_match(product_price, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(product_price, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(product_price, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1) AS DECIMAL(12,2)) END) IS NULL) AS rejected_cells, count(DISTINCT product_price) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'product_quantity' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_quantity IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(product_quantity, '[ \t\n\x0B\f\r]*')) AS blank_cells, count(*) FILTER (WHERE product_quantity IS NOT NULL AND NOT regexp_full_match(product_quantity, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(product_quantity, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(product_quantity, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS INTEGER) END) IS NULL) AS rejected_cells, count(DISTINCT product_quantity) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'sale_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sale_date IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(sale_date, '[ \t\n\x0B\f\r]*')) AS blank_cells, count(*) FILTER (WHERE sale_date IS NOT NULL AND NOT regexp_full_match(sale_date, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END) IS NULL) AS rejected_cells, count(DISTINCT sale_date) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'sale_customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sale_customer_id IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(sale_customer_id, '[ \t\n\x0B\f\r]*')) AS blank_cells, count(*) FILTER (WHERE sale_customer_id IS NOT NULL AND NOT regexp_full_match(sale_customer_id, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(sale_customer_id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(sale_customer_id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS BIGINT) END) IS NULL) AS rejected_cells, count(DISTINCT sale_customer_id) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'sale_seller_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sale_seller_id IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(sale_seller_id, '[ \t\n\x0B\f\r]*')) AS blank_cells, count(*) FILTER (WHERE sale_seller_id IS NOT NULL AND NOT regexp_full_match(sale_seller_id, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(sale_seller_id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(sale_seller_id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS BIGINT) END) IS NULL) AS rejected_cells, count(DISTINCT sale_seller_id) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'sale_product_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sale_product_id IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(sale_product_id, '[ \t\n\x0B\f\r]*')) AS blank_cells, count(*) FILTER (WHERE sale_product_id IS NOT NULL AND NOT regexp_full_match(sale_product_id, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(sale_product_id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(sale_product_id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS BIGINT) END) IS NULL) AS rejected_cells, count(DISTINCT sale_product_id) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'sale_quantity' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sale_quantity IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(sale_quantity, '[ \t\n\x0B\f\r]*')) AS blank_cells, count(*) FILTER (WHERE sale_quantity IS NOT NULL AND NOT regexp_full_match(sale_quantity, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(sale_quantity, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(sale_quantity, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS INTEGER) END) IS NULL) AS rejected_cells, count(DISTINCT sale_quantity) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'sale_total_price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sale_total_price IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(sale_total_price, '[ \t\n\x0B\f\r]*')) AS blank_cells, count(*) FILTER (WHERE sale_total_price IS NOT NULL AND NOT regexp_full_match(sale_total_price, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(sale_total_price, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(sale_total_price, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1) AS DECIMAL(12,2)) END) IS NULL) AS rejected_cells, count(DISTINCT sale_total_price) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'store_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE store_name IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(store_name, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT store_name) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'store_location' AS column_name, count(*) AS rows, count(*) FILTER (WHERE store_location IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(store_location, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT store_location) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'store_city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE store_city IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(store_city, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT store_city) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'store_state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE store_state IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(store_state, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT store_state) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'store_country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE store_country IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(store_country, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT store_country) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'store_phone' AS column_name, count(*) AS rows, count(*) FILTER (WHERE store_phone IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(store_phone, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT store_phone) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'store_email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE store_email IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(store_email, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT store_email) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'pet_category' AS column_name, count(*) AS rows, count(*) FILTER (WHERE pet_category IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(pet_category, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT pet_category) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'product_weight' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_weight IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(product_weight, '[ \t\n\x0B\f\r]*')) AS blank_cells, count(*) FILTER (WHERE product_weight IS NOT NULL AND NOT regexp_full_match(product_weight, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(product_weight, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(product_weight, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1) AS DECIMAL(12,2)) END) IS NULL) AS rejected_cells, count(DISTINCT product_weight) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'product_color' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_color IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(product_color, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT product_color) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'product_size' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_size IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(product_size, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT product_size) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'product_brand' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_brand IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(product_brand, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT product_brand) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'product_material' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_material IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(product_material, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT product_material) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'product_description' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_description IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(product_description, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT product_description) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'product_rating' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_rating IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(product_rating, '[ \t\n\x0B\f\r]*')) AS blank_cells, count(*) FILTER (WHERE product_rating IS NOT NULL AND NOT regexp_full_match(product_rating, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(product_rating, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(product_rating, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1) AS DECIMAL(3,1)) END) IS NULL) AS rejected_cells, count(DISTINCT product_rating) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'product_reviews' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_reviews IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(product_reviews, '[ \t\n\x0B\f\r]*')) AS blank_cells, count(*) FILTER (WHERE product_reviews IS NOT NULL AND NOT regexp_full_match(product_reviews, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(product_reviews, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(product_reviews, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS INTEGER) END) IS NULL) AS rejected_cells, count(DISTINCT product_reviews) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'product_release_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_release_date IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(product_release_date, '[ \t\n\x0B\f\r]*')) AS blank_cells, count(*) FILTER (WHERE product_release_date IS NOT NULL AND NOT regexp_full_match(product_release_date, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(product_release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(product_release_date, '%m/%d/%Y') AS DATE) END) IS NULL) AS rejected_cells, count(DISTINCT product_release_date) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'product_expiry_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_expiry_date IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(product_expiry_date, '[ \t\n\x0B\f\r]*')) AS blank_cells, count(*) FILTER (WHERE product_expiry_date IS NOT NULL AND NOT regexp_full_match(product_expiry_date, '[ \t\n\x0B\f\r]*') AND (CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(product_expiry_date, '%m/%d/%Y') AS DATE) END) IS NULL) AS rejected_cells, count(DISTINCT product_expiry_date) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'supplier_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE supplier_name IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(supplier_name, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT supplier_name) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'supplier_contact' AS column_name, count(*) AS rows, count(*) FILTER (WHERE supplier_contact IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(supplier_contact, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT supplier_contact) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'supplier_email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE supplier_email IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(supplier_email, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT supplier_email) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'supplier_phone' AS column_name, count(*) AS rows, count(*) FILTER (WHERE supplier_phone IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(supplier_phone, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT supplier_phone) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'supplier_address' AS column_name, count(*) AS rows, count(*) FILTER (WHERE supplier_address IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(supplier_address, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT supplier_address) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'supplier_city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE supplier_city IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(supplier_city, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT supplier_city) AS distinct_values FROM sale_file_rows
UNION ALL
SELECT 'supplier_country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE supplier_country IS NULL) AS null_cells, count(*) FILTER (WHERE regexp_full_match(supplier_country, '[ \t\n\x0B\f\r]*')) AS blank_cells, CAST(0 AS BIGINT) AS rejected_cells, count(DISTINCT supplier_country) AS distinct_values FROM sale_file_rows
