-- Metros for every second code (by Code) plus an unknown code, ordered by Area, Title, Code.
WITH codes AS (SELECT Code FROM (SELECT Code, row_number() OVER (ORDER BY Code) AS i FROM metro_areas) WHERE (i - 1) % 2 = 0
               UNION ALL SELECT 99999)
SELECT row_number() OVER (ORDER BY Area, Title, Code)::BIGINT AS position, Code, Area, Title
FROM metro_areas WHERE Code IN (SELECT Code FROM codes)
