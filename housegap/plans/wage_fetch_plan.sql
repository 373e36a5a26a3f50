-- Wage download URL, file name and need per metro-quarter.
WITH g AS (SELECT m.Code, y.range AS year, q.range AS quarter, printf('C%04d', m.Code // 10) AS area
           FROM metro_areas m CROSS JOIN range(2014, 2025) y CROSS JOIN range(1, 5) q)
SELECT Code, year::BIGINT AS year, quarter::BIGINT AS quarter, area, area || '_' || year || '_' || quarter || '.csv' AS file_name,
       'https://data.bls.gov/cew/data/api/' || year || '/' || quarter || '/area/' || area || '.csv' AS url,
       NOT EXISTS (SELECT 1 FROM cache_files c WHERE c.path = 'qcew/' || area || '_' || year || '_' || quarter || '.csv') AS needs_download
FROM g
