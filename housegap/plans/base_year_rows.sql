-- Joined current stores from 2016 on with each metro's 2016 values attached.
WITH cur_w AS (SELECT Area, Code, Year, Total_Wages, Real_Total_Wages, Change_Real_Wage, written_at FROM (SELECT *, row_number() OVER (PARTITION BY Code, Year ORDER BY written_at DESC, Total_Wages DESC, Real_Total_Wages DESC, Area DESC) AS rn FROM annual_wage_store) WHERE rn = 1), cur_p AS (SELECT Area, Code, Year, Total_Permits, CASE WHEN isnan(Change_Permit) THEN NULL ELSE Change_Permit END AS Change_Permit, written_at FROM (SELECT *, row_number() OVER (PARTITION BY Code, Year ORDER BY written_at DESC, Total_Permits DESC, Area DESC) AS rn FROM annual_permit_store) WHERE rn = 1),
j AS (SELECT w.Area, w.Code, w.Year, w.Real_Total_Wages, p.Total_Permits FROM cur_w w JOIN cur_p p ON w.Code = p.Code AND w.Year = p.Year),
b AS (SELECT Code, Real_Total_Wages AS Base_Wage, Total_Permits AS Base_Permits FROM j WHERE Year = 2016)
SELECT j.Area, j.Code, j.Year, j.Real_Total_Wages, j.Total_Permits, b.Base_Wage, b.Base_Permits FROM j LEFT JOIN b ON j.Code = b.Code WHERE j.Year >= 2016
