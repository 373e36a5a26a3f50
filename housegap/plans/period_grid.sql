-- Metro x year x month keys for quarters 1, 2 and 4 of 2014-2024.
SELECT m.Code, m.Area, y.range::BIGINT AS Year, q.q::BIGINT AS Quarter, mo.range::BIGINT AS Month, printf('%02d', mo.range) AS month_text
FROM metro_areas m CROSS JOIN range(2014, 2025) y CROSS JOIN (VALUES (1), (2), (4)) q(q) CROSS JOIN range(1, 13) mo
WHERE mo.range BETWEEN 3 * q.q - 2 AND 3 * q.q
