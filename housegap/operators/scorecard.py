"""A rating of metros that reads nothing but the published marts."""

#: Spark SQL over the four marts by name: how far housing lags wages in each metro, and on what data.
METRO_SCORECARD = """
WITH pressure AS (
  SELECT Code, any_value(Area) AS Area, count_if(Zoning_Pressure > 1) AS pressure_years,
         max(struct(Zoning_Pressure, -Year AS earliest)) FILTER (WHERE Zoning_Pressure IS NOT NULL) AS peak
  FROM annual_metrics GROUP BY Code),
gaps AS (
  SELECT Code, Structural_Gap AS latest_gap, rank() OVER (ORDER BY Structural_Gap DESC) AS gap_rank
  FROM cumulative_metrics WHERE Year = 2024 AND Structural_Gap IS NOT NULL),
quarters AS (
  SELECT Code, count_if(Total_Wages IS NULL) AS missing_quarters FROM wages_metrics GROUP BY Code),
months AS (
  SELECT Code, count_if(Total_Permits IS NULL) AS missing_months FROM permits_metrics GROUP BY Code)
SELECT Code, Area, pressure_years, -peak.earliest AS peak_year, peak.Zoning_Pressure AS peak_pressure, latest_gap,
       CAST(gap_rank AS BIGINT) AS gap_rank, coalesce(missing_quarters, 0) AS missing_quarters,
       coalesce(missing_months, 0) AS missing_months
FROM pressure LEFT JOIN gaps USING (Code) LEFT JOIN quarters USING (Code) LEFT JOIN months USING (Code)
"""
