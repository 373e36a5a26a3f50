-- Metro code to wage-file area code and back.
SELECT Code, printf('C%04d', Code // 10) AS area, (Code // 10) * 10 AS back_code, (Code // 10) * 10 = Code AS same_code FROM metro_areas
