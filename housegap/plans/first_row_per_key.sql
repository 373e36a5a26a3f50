-- Per wage file, its first level-40 row in file order and how many level-40 rows it has.
SELECT file_name, row_no, total_qtrly_wages, candidates FROM (
  SELECT file_name, row_no, total_qtrly_wages,
         count(*) OVER (PARTITION BY file_name) AS candidates,
         row_number() OVER (PARTITION BY file_name ORDER BY row_no) AS rn
  FROM wage_file_rows WHERE agglvl_code = 40) WHERE rn = 1
