-- Current stores joined on name, code and year; written_at suffixed by side.
WITH cur_w AS (SELECT Area, Code, Year, Total_Wages, Real_Total_Wages, Change_Real_Wage, written_at FROM (SELECT *, row_number() OVER (PARTITION BY Code, Year ORDER BY written_at DESC, Total_Wages DESC, Real_Total_Wages DESC, Area DESC) AS rn FROM annual_wage_store) WHERE rn = 1), cur_p AS (SELECT Area, Code, Year, Total_Permits, Change_Permit, written_at FROM (SELECT *, row_number() OVER (PARTITION BY Code, Year ORDER BY written_at DESC, Total_Permits DESC, Area DESC) AS rn FROM annual_permit_store) WHERE rn = 1)
SELECT w.Area, w.Code, w.Year, w.Total_Wages, w.Real_Total_Wages, w.Change_Real_Wage, w.written_at AS written_at_wage,
       p.Total_Permits, p.Change_Permit, p.written_at AS written_at_permit
FROM cur_w w JOIN cur_p p ON w.Area = p.Area AND w.Code = p.Code AND w.Year = p.Year
