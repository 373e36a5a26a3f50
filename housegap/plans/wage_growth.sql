-- Year-over-year real wage growth per metro over the current store.
WITH cur_w AS (SELECT Area, Code, Year, Total_Wages, Real_Total_Wages, Change_Real_Wage, written_at FROM (SELECT *, row_number() OVER (PARTITION BY Code, Year ORDER BY written_at DESC, Total_Wages DESC, Real_Total_Wages DESC, Area DESC) AS rn FROM annual_wage_store) WHERE rn = 1),
l AS (SELECT *, lag(Real_Total_Wages) OVER (PARTITION BY Code ORDER BY Year) AS prev FROM cur_w)
SELECT Area, Code, Year, Real_Total_Wages, (CASE WHEN (Real_Total_Wages) IS NULL OR (prev) IS NULL OR isnan(Real_Total_Wages) OR isnan(prev) THEN NULL WHEN (prev) = 0 THEN CASE WHEN (Real_Total_Wages) > 0 THEN 'inf'::DOUBLE WHEN (Real_Total_Wages) < 0 THEN '-inf'::DOUBLE END WHEN isnan((Real_Total_Wages) / (prev)) THEN NULL ELSE (Real_Total_Wages) / (prev) END - 1) * 100 AS Change_Real_Wage FROM l
