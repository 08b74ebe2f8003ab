SELECT * FROM $chart_values WHERE event IN ('500m', '1000m', '1500m')
UNION ALL
SELECT * REPLACE ('All' AS event) FROM $chart_values
