-- Metros lacking at least one requested year in the wage store.
SELECT m.Code, m.Area, m.Title, count(*)::BIGINT AS missing_years
FROM metro_areas m CROSS JOIN range(2014, 2025) y
WHERE NOT EXISTS (SELECT 1 FROM annual_wage_store s WHERE s.Code = m.Code AND s.Year = y.range)
GROUP BY m.Code, m.Area, m.Title
