-- Target rows (to 2021) whose key is not in the batch (from 2020), plus all batch rows.
SELECT Area, Code, Year, Total_Permits, Change_Permit, written_at FROM annual_permit_store t
WHERE t.Year <= 2021 AND NOT EXISTS (SELECT 1 FROM annual_permit_store b WHERE b.Year >= 2020 AND b.Code = t.Code AND b.Year = t.Year)
UNION ALL
SELECT Area, Code, Year, Total_Permits, Change_Permit, written_at FROM annual_permit_store WHERE Year >= 2020
