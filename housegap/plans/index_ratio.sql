-- Growth factors from the stored changes and their ratio, with the zero-divisor rules.
WITH cur_w AS (SELECT Area, Code, Year, Total_Wages, Real_Total_Wages, Change_Real_Wage, written_at FROM (SELECT *, row_number() OVER (PARTITION BY Code, Year ORDER BY written_at DESC, Total_Wages DESC, Real_Total_Wages DESC, Area DESC) AS rn FROM annual_wage_store) WHERE rn = 1), cur_p AS (SELECT Area, Code, Year, Total_Permits, CASE WHEN isnan(Change_Permit) THEN NULL ELSE Change_Permit END AS Change_Permit, written_at FROM (SELECT *, row_number() OVER (PARTITION BY Code, Year ORDER BY written_at DESC, Total_Permits DESC, Area DESC) AS rn FROM annual_permit_store) WHERE rn = 1),
i AS (SELECT w.Code, w.Year, 1 + w.Change_Real_Wage / 100 AS Wage_Index, 1 + p.Change_Permit / 100 AS Permit_Index
      FROM cur_w w JOIN cur_p p ON w.Code = p.Code AND w.Year = p.Year)
SELECT Code, Year, Wage_Index, Permit_Index, CASE WHEN (Wage_Index) IS NULL OR (Permit_Index) IS NULL OR isnan(Wage_Index) OR isnan(Permit_Index) THEN NULL WHEN (Permit_Index) = 0 THEN CASE WHEN (Wage_Index) > 0 THEN 'inf'::DOUBLE WHEN (Wage_Index) < 0 THEN '-inf'::DOUBLE END WHEN isnan((Wage_Index) / (Permit_Index)) THEN NULL ELSE (Wage_Index) / (Permit_Index) END AS Zoning_Pressure FROM i
