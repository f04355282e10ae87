WITH typed AS (
  SELECT
    CASE WHEN regexp_full_match(id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS BIGINT) END AS id,
    customer_first_name AS customer_first_name,
    customer_last_name AS customer_last_name,
    CASE WHEN regexp_full_match(customer_age, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(customer_age, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS INTEGER) END AS customer_age,
    customer_email AS customer_email,
    customer_country AS customer_country,
    customer_postal_code AS customer_postal_code,
    customer_pet_type AS customer_pet_type,
    customer_pet_name AS customer_pet_name,
    customer_pet_breed AS customer_pet_breed,
    seller_first_name AS seller_first_name,
    seller_last_name AS seller_last_name,
    seller_email AS seller_email,
    seller_country AS seller_country,
    seller_postal_code AS seller_postal_code,
    product_name AS product_name,
    product_category AS product_category,
    CASE WHEN regexp_full_match(product_price, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(product_price, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1) AS DECIMAL(12,2)) END AS product_price,
    CASE WHEN regexp_full_match(product_quantity, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(product_quantity, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS INTEGER) END AS product_quantity,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_date,
    CASE WHEN regexp_full_match(sale_customer_id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(sale_customer_id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS BIGINT) END AS sale_customer_id,
    CASE WHEN regexp_full_match(sale_seller_id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(sale_seller_id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS BIGINT) END AS sale_seller_id,
    CASE WHEN regexp_full_match(sale_product_id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(sale_product_id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS BIGINT) END AS sale_product_id,
    CASE WHEN regexp_full_match(sale_quantity, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(sale_quantity, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS INTEGER) END AS sale_quantity,
    CASE WHEN regexp_full_match(sale_total_price, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(sale_total_price, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1) AS DECIMAL(12,2)) END AS sale_total_price,
    store_name AS store_name,
    store_location AS store_location,
    store_city AS store_city,
    store_state AS store_state,
    store_country AS store_country,
    store_phone AS store_phone,
    store_email AS store_email,
    pet_category AS pet_category,
    CASE WHEN regexp_full_match(product_weight, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(product_weight, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1) AS DECIMAL(12,2)) END AS product_weight,
    product_color AS product_color,
    product_size AS product_size,
    product_brand AS product_brand,
    product_material AS product_material,
    product_description AS product_description,
    CASE WHEN regexp_full_match(product_rating, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(product_rating, '[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1) AS DECIMAL(3,1)) END AS product_rating,
    CASE WHEN regexp_full_match(product_reviews, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(product_reviews, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS INTEGER) END AS product_reviews,
    CASE WHEN regexp_full_match(product_release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(product_release_date, '%m/%d/%Y') AS DATE) END AS product_release_date,
    CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(product_expiry_date, '%m/%d/%Y') AS DATE) END AS product_expiry_date,
    supplier_name AS supplier_name,
    supplier_contact AS supplier_contact,
    supplier_email AS supplier_email,
    supplier_phone AS supplier_phone,
    supplier_address AS supplier_address,
    supplier_city AS supplier_city,
    supplier_country AS supplier_country,
    source_file,
    CAST(row_number() OVER (ORDER BY source_file NULLS FIRST, CASE WHEN regexp_full_match(id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS BIGINT) END NULLS FIRST, id NULLS FIRST, customer_first_name NULLS FIRST, customer_last_name NULLS FIRST, customer_age NULLS FIRST, customer_email NULLS FIRST, customer_country NULLS FIRST, customer_postal_code NULLS FIRST, customer_pet_type NULLS FIRST, customer_pet_name NULLS FIRST, customer_pet_breed NULLS FIRST, seller_first_name NULLS FIRST, seller_last_name NULLS FIRST, seller_email NULLS FIRST, seller_country NULLS FIRST, seller_postal_code NULLS FIRST, product_name NULLS FIRST, product_category NULLS FIRST, product_price NULLS FIRST, product_quantity NULLS FIRST, sale_date NULLS FIRST, sale_customer_id NULLS FIRST, sale_seller_id NULLS FIRST, sale_product_id NULLS FIRST, sale_quantity NULLS FIRST, sale_total_price NULLS FIRST, store_name NULLS FIRST, store_location NULLS FIRST, store_city NULLS FIRST, store_state NULLS FIRST, store_country NULLS FIRST, store_phone NULLS FIRST, store_email NULLS FIRST, pet_category NULLS FIRST, product_weight NULLS FIRST, product_color NULLS FIRST, product_size NULLS FIRST, product_brand NULLS FIRST, product_material NULLS FIRST, product_description NULLS FIRST, product_rating NULLS FIRST, product_reviews NULLS FIRST, product_release_date NULLS FIRST, product_expiry_date NULLS FIRST, supplier_name NULLS FIRST, supplier_contact NULLS FIRST, supplier_email NULLS FIRST, supplier_phone NULLS FIRST, supplier_address NULLS FIRST, supplier_city NULLS FIRST, supplier_country NULLS FIRST) AS BIGINT) AS source_row_number
  FROM sale_file_rows
)
SELECT sale_customer_id AS customer_id, customer_first_name, customer_last_name, customer_age, customer_email, customer_country, customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed
FROM (SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY source_row_number) AS rn FROM typed) t
WHERE rn = 1
