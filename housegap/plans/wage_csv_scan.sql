-- Lines of well-named wage files with metro, year and quarter from the file name.
SELECT regexp_extract(file_name, '^(C[0-9]{4})', 1) AS area_code,
       CAST(regexp_extract(file_name, '^C([0-9]{4})', 1) AS BIGINT) * 10 AS Code,
       CAST(regexp_extract(file_name, '_([0-9]{4})_', 1) AS BIGINT) AS file_year,
       CAST(regexp_extract(file_name, '_([1-4])\.csv$', 1) AS BIGINT) AS file_quarter,
       file_name, row_no, agglvl_code, own_code, industry_code, total_qtrly_wages
FROM wage_file_rows WHERE regexp_full_match(file_name, 'C[0-9]{4}_[0-9]{4}_[1-4]\.csv')
