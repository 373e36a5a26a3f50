-- Stored (Code, Year) keys held more than once, with their number of distinct versions.
WITH v AS (
  SELECT 'wages' AS store, Code, Year, count(*) AS n FROM annual_wage_store
  GROUP BY Area, Code, Year, Total_Wages, Real_Total_Wages, Change_Real_Wage, written_at
  UNION ALL
  SELECT 'permits' AS store, Code, Year, count(*) AS n FROM annual_permit_store
  GROUP BY Area, Code, Year, Total_Permits, Change_Permit, written_at)
SELECT store, Code, Year, SUM(n)::BIGINT AS copies, count(*)::BIGINT AS distinct_versions
FROM v GROUP BY store, Code, Year HAVING SUM(n) > 1
