-- Expected metro-years versus distinct stored keys within the request, per store.
WITH g AS (SELECT m.Code, y.range AS Year FROM metro_areas m CROSS JOIN range(2014, 2025) y),
w AS (SELECT count(*) AS actual FROM (SELECT DISTINCT s.Code, s.Year FROM annual_wage_store s JOIN g ON s.Code = g.Code AND s.Year = g.Year)),
p AS (SELECT count(*) AS actual FROM (SELECT DISTINCT s.Code, s.Year FROM annual_permit_store s JOIN g ON s.Code = g.Code AND s.Year = g.Year)),
e AS (SELECT count(*) AS expected FROM g)
SELECT 'wages' AS store, e.expected::BIGINT AS expected, w.actual::BIGINT AS actual, e.expected = w.actual AS complete FROM e, w
UNION ALL
SELECT 'permits', e.expected::BIGINT, p.actual::BIGINT, e.expected = p.actual FROM e, p
