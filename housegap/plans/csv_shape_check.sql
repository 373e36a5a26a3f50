-- Lines of the metro CSV (header, then rows by Code) whose comma count + 1 is not three.
WITH lines AS (SELECT 1::BIGINT AS line_no, 'Code,Area,Title' AS line
               UNION ALL SELECT (row_number() OVER (ORDER BY Code) + 1)::BIGINT, CAST(Code AS VARCHAR) || ',' || Area || ',' || Title FROM metro_areas)
SELECT line_no, (length(line) - length(replace(line, ',', '')) + 1)::BIGINT AS fields, line FROM lines
WHERE length(line) - length(replace(line, ',', '')) + 1 <> 3
