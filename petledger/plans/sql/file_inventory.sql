WITH i AS (SELECT source_file, file_modified_at, CASE WHEN regexp_full_match(id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(id, '[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*', 1) AS BIGINT) END AS lid FROM sale_file_rows)
SELECT source_file, min(file_modified_at) AS file_modified_at, count(*) AS lines, count(*) FILTER (WHERE lid IS NULL) AS null_ids,
       min(lid) AS min_id, max(lid) AS max_id, count(DISTINCT lid) AS distinct_ids,
       CAST(CASE WHEN max(lid) IS NULL THEN 0 ELSE greatest(max(lid), 0) - count(DISTINCT lid) FILTER (WHERE lid >= 1) END AS BIGINT) AS missing_ids
FROM i GROUP BY source_file
