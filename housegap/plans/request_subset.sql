-- Current wage store for every third metro (by Code) and years 2016-2020.
WITH cur_w AS (SELECT Area, Code, Year, Total_Wages, Real_Total_Wages, Change_Real_Wage, written_at FROM (SELECT *, row_number() OVER (PARTITION BY Code, Year ORDER BY written_at DESC, Total_Wages DESC, Real_Total_Wages DESC, Area DESC) AS rn FROM annual_wage_store) WHERE rn = 1),
codes AS (SELECT Code FROM (SELECT Code, row_number() OVER (ORDER BY Code) AS i FROM metro_areas) WHERE (i - 1) % 3 = 0)
SELECT Area, Code, Year, Total_Wages, Real_Total_Wages, Change_Real_Wage FROM cur_w
WHERE Code IN (SELECT Code FROM codes) AND Year BETWEEN 2016 AND 2020
