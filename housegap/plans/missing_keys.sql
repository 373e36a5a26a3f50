-- Expected metro-years with no row in the permit store.
SELECT m.Code, y.range::BIGINT AS Year FROM metro_areas m CROSS JOIN range(2014, 2025) y
WHERE NOT EXISTS (SELECT 1 FROM annual_permit_store s WHERE s.Code = m.Code AND s.Year = y.range)
