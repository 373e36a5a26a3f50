-- Stored 2016 wage rows per metro (repeats counted).
SELECT m.Code, COALESCE(c.n, 0)::BIGINT AS base_rows, COALESCE(c.n, 0) > 1 AS duplicated
FROM metro_areas m LEFT JOIN (SELECT Code, count(*) AS n FROM annual_wage_store WHERE Year = 2016 GROUP BY Code) c ON c.Code = m.Code
