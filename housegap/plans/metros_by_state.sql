-- First eight metros by name of the most common single-state Title.
WITH st AS (SELECT Title FROM metro_areas WHERE NOT regexp_matches(Title, '[- ]') GROUP BY Title ORDER BY count(*) DESC, Title LIMIT 1)
SELECT row_number() OVER (ORDER BY Area, Code)::BIGINT AS rank, Code, Area, Title
FROM metro_areas WHERE Title = (SELECT Title FROM st) ORDER BY Area, Code LIMIT 8
