-- Rows below each workbook's header row (first row with a CSA or CBSA cell, else row 6).
WITH h AS (SELECT path, COALESCE(min(CASE WHEN len(list_filter(cells, lambda c: upper(trim(c)) IN ('CSA', 'CBSA'))) > 0 THEN row_no END), 6) AS header_row_no
           FROM permit_sheet_rows GROUP BY path)
SELECT r.path, h.header_row_no::BIGINT AS header_row_no, r.row_no, r.cells FROM permit_sheet_rows r JOIN h ON r.path = h.path WHERE r.row_no > h.header_row_no
