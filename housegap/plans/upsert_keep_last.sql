-- Store plus a later batch (2020 keys, Total_Wages + 1); the last written row per key.
WITH cur_w AS (SELECT Area, Code, Year, Total_Wages, Real_Total_Wages, Change_Real_Wage, written_at FROM (SELECT *, row_number() OVER (PARTITION BY Code, Year ORDER BY written_at DESC, Total_Wages DESC, Real_Total_Wages DESC, Area DESC) AS rn FROM annual_wage_store) WHERE rn = 1),
batch AS (SELECT Area, Code, Year, Total_Wages + 1 AS Total_Wages, Real_Total_Wages, Change_Real_Wage FROM cur_w WHERE Year = 2020),
allrows AS (SELECT Area, Code, Year, Total_Wages, Real_Total_Wages, Change_Real_Wage, written_at, 0 AS b FROM annual_wage_store
            UNION ALL SELECT *, (SELECT max(written_at) FROM annual_wage_store) + INTERVAL 1 DAY, 1 FROM batch)
SELECT Area, Code, Year, Total_Wages, Real_Total_Wages, Change_Real_Wage FROM (
  SELECT *, row_number() OVER (PARTITION BY Code, Year ORDER BY written_at DESC, b DESC, Total_Wages DESC, Real_Total_Wages DESC, Area DESC) AS rn FROM allrows)
WHERE rn = 1
