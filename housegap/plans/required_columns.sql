-- Workbooks whose named header lacks CBSA, Name or Total.
WITH h AS (SELECT path, COALESCE(min(CASE WHEN len(list_filter(cells, lambda c: upper(trim(c)) IN ('CSA', 'CBSA'))) > 0 THEN row_no END), 6) AS header_row_no
           FROM permit_sheet_rows GROUP BY path),
hr AS (SELECT r.path, r.cells FROM permit_sheet_rows r JOIN h ON r.path = h.path AND r.row_no = h.header_row_no),
cells AS (SELECT path, gs.p AS position, CASE WHEN cells[gs.p] IS NULL OR trim(cells[gs.p]) = '' THEN 'nan' ELSE trim(cells[gs.p]) END AS base
          FROM hr, LATERAL generate_series(1, len(cells)) gs(p)),
k AS (SELECT *, row_number() OVER (PARTITION BY path, base ORDER BY position) AS k FROM cells),
names AS (SELECT path, CASE WHEN k = 1 THEN base WHEN k = 2 THEN base || '_year_to_date' ELSE base || '_year_to_date_' || (k - 1) END AS name FROM k),
paths AS (SELECT DISTINCT path FROM permit_sheet_rows),
nl AS (SELECT path, list(name) AS names FROM names GROUP BY path),
m AS (SELECT p.path, list_filter(['CBSA', 'Name', 'Total'], lambda r: NOT list_contains(COALESCE(nl.names, []::VARCHAR[]), r)) AS missing FROM paths p LEFT JOIN nl ON nl.path = p.path)
SELECT path, missing FROM m WHERE len(missing) > 0
