-- Up to ten 2019 manifest entries by cbsa_code, quarter, src_csv.
WITH m AS (
SELECT regexp_extract(path, '(C[0-9]{4})_[0-9]{4}_[1-4]\.csv$', 1) AS qcew_area,
       CAST(regexp_extract(path, 'C([0-9]{4})_[0-9]{4}_[1-4]\.csv$', 1) AS BIGINT) * 10 AS cbsa_code,
       CAST(regexp_extract(path, '_([0-9]{4})_[1-4]\.csv$', 1) AS BIGINT) AS year,
       CAST(regexp_extract(path, '_([1-4])\.csv$', 1) AS BIGINT) AS quarter,
       path AS src_csv
FROM cache_files WHERE regexp_full_match(path, 'qcew/(.*/)?C[0-9]{4}_[0-9]{4}_[1-4]\.csv'))
SELECT * FROM m WHERE year = 2019 ORDER BY cbsa_code, quarter, src_csv LIMIT 10
