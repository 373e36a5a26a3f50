-- Every stored wage row with the declared columns.
SELECT Area, Code, Year, Total_Wages, Real_Total_Wages, Change_Real_Wage FROM annual_wage_store
