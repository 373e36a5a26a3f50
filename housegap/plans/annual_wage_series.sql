-- Annual real wages in 2024 prices with year-over-year growth per metro.
WITH wf AS (SELECT file_name, total_qtrly_wages FROM (SELECT file_name, total_qtrly_wages, row_number() OVER (PARTITION BY file_name ORDER BY row_no) AS rn FROM wage_file_rows WHERE agglvl_code = 40 AND regexp_full_match(file_name, 'C[0-9]{4}_[0-9]{4}_[1-4]\.csv')) WHERE rn = 1),
grid AS (SELECT m.Area, m.Code, y.range AS Year, q.range AS Quarter FROM metro_areas m CROSS JOIN range(2014, 2025) y CROSS JOIN range(1, 5) q),
qw AS (SELECT g.Area, g.Code::BIGINT AS Code, g.Year::BIGINT AS Year, g.Quarter::BIGINT AS Quarter, wf.total_qtrly_wages::BIGINT AS Total_Wages FROM grid g LEFT JOIN wf ON wf.file_name = printf('C%04d_%d_%d.csv', g.Code // 10, g.Year, g.Quarter)),
a AS (SELECT Area, Code, Year, COALESCE(SUM(Total_Wages), 0)::BIGINT AS Total_Wages FROM qw GROUP BY Area, Code, Year),
r AS (SELECT a.Area, a.Code, a.Year, a.Total_Wages,
        CASE WHEN p.cpi IS NULL THEN a.Total_Wages::DOUBLE
             ELSE a.Total_Wages::DOUBLE * ((SELECT cpi FROM price_index WHERE year = 2024) / p.cpi) END AS Real_Total_Wages
      FROM a LEFT JOIN price_index p ON p.year = a.Year),
l AS (SELECT *, lag(Real_Total_Wages) OVER (PARTITION BY Code ORDER BY Year) AS prev FROM r)
SELECT Area, Code, Year, Total_Wages, Real_Total_Wages,
       (CASE WHEN (Real_Total_Wages) IS NULL OR (prev) IS NULL OR isnan(Real_Total_Wages) OR isnan(prev) THEN NULL WHEN (prev) = 0 THEN CASE WHEN (Real_Total_Wages) > 0 THEN 'inf'::DOUBLE WHEN (Real_Total_Wages) < 0 THEN '-inf'::DOUBLE END WHEN isnan((Real_Total_Wages) / (prev)) THEN NULL ELSE (Real_Total_Wages) / (prev) END - 1) * 100 AS Change_Real_Wage
FROM l
