-- Quarterly wages summed per metro and year, 0 when all quarters are missing.
WITH wf AS (SELECT file_name, total_qtrly_wages FROM (SELECT file_name, total_qtrly_wages, row_number() OVER (PARTITION BY file_name ORDER BY row_no) AS rn FROM wage_file_rows WHERE agglvl_code = 40 AND regexp_full_match(file_name, 'C[0-9]{4}_[0-9]{4}_[1-4]\.csv')) WHERE rn = 1),
grid AS (SELECT m.Area, m.Code, y.range AS Year, q.range AS Quarter FROM metro_areas m CROSS JOIN range(2014, 2025) y CROSS JOIN range(1, 5) q),
qw AS (SELECT g.Area, g.Code::BIGINT AS Code, g.Year::BIGINT AS Year, g.Quarter::BIGINT AS Quarter, wf.total_qtrly_wages::BIGINT AS Total_Wages FROM grid g LEFT JOIN wf ON wf.file_name = printf('C%04d_%d_%d.csv', g.Code // 10, g.Year, g.Quarter))
SELECT Area, Code, Year, COALESCE(SUM(Total_Wages), 0)::BIGINT AS Total_Wages FROM qw GROUP BY Area, Code, Year
