-- Unique series label per metro.
SELECT Code, Area || ', ' || CAST(Code AS VARCHAR) AS label FROM metro_areas
