-- Year-over-year permit growth per metro over the current store.
WITH cur_p AS (SELECT Area, Code, Year, Total_Permits, CASE WHEN isnan(Change_Permit) THEN NULL ELSE Change_Permit END AS Change_Permit, written_at FROM (SELECT *, row_number() OVER (PARTITION BY Code, Year ORDER BY written_at DESC, Total_Permits DESC, Area DESC) AS rn FROM annual_permit_store) WHERE rn = 1),
l AS (SELECT *, lag(Total_Permits) OVER (PARTITION BY Code ORDER BY Year) AS prev FROM cur_p)
SELECT Area, Code, Year, Total_Permits, (CASE WHEN (Total_Permits) IS NULL OR (prev) IS NULL OR isnan(Total_Permits) OR isnan(prev) THEN NULL WHEN (prev) = 0 THEN CASE WHEN (Total_Permits) > 0 THEN 'inf'::DOUBLE WHEN (Total_Permits) < 0 THEN '-inf'::DOUBLE END WHEN isnan((Total_Permits) / (prev)) THEN NULL ELSE (Total_Permits) / (prev) END - 1) * 100 AS Change_Permit FROM l
