-- Permit report URL by era, file names and presence per month 2014-01 to 2025-06.
WITH mo AS (SELECT (i // 12)::BIGINT AS year, (i % 12 + 1)::BIGINT AS month FROM (SELECT range AS i FROM range(2014 * 12, 2025 * 12 + 6))),
p AS (SELECT year, month, printf('%d%02d', year, month) AS ym, printf('%02d', month) AS mm FROM mo),
names AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS name FROM cache_files WHERE contains(path, '/')),
plan AS (SELECT year, month,
  CASE WHEN year * 100 + month <= 201910 THEN 'https://www.census.gov/construction/bps/txt/tb3u' || ym || '.txt'
       WHEN year * 100 + month <= 202312 THEN 'https://www.census.gov/construction/bps/xls/msamonthly_' || ym || '.xls'
       ELSE 'https://www.census.gov/construction/bps/xls/cbsamonthly_' || ym || '.xls' END AS url,
  CASE WHEN year * 100 + month <= 201910 THEN 'tb3u' || ym || '.txt' ELSE 'cbsamonthly_' || ym || '.xls' END AS raw_name,
  'CBSA_' || year || '_' || mm || '.csv' AS csv_name FROM p)
SELECT year, month, url, raw_name, csv_name,
       raw_name IN (SELECT name FROM names) AS raw_present, csv_name IN (SELECT name FROM names) AS csv_present
FROM plan
