-- Current stored wages restated in 2024 prices; years without a price level stay nominal.
WITH cur_w AS (SELECT Area, Code, Year, Total_Wages, Real_Total_Wages, Change_Real_Wage, written_at FROM (SELECT *, row_number() OVER (PARTITION BY Code, Year ORDER BY written_at DESC, Total_Wages DESC, Real_Total_Wages DESC, Area DESC) AS rn FROM annual_wage_store) WHERE rn = 1)
SELECT c.Area, c.Code, c.Year, c.Total_Wages,
       CASE WHEN p.cpi IS NULL THEN c.Total_Wages::DOUBLE
            ELSE c.Total_Wages::DOUBLE * ((SELECT cpi FROM price_index WHERE year = 2024) / p.cpi) END AS Real_Total_Wages
FROM cur_w c LEFT JOIN price_index p ON p.year = c.Year
