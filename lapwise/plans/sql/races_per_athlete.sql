SELECT name, count(*) AS races, rank() OVER (ORDER BY count(*) DESC) AS race_rank
FROM race_results
WHERE event IN ('500m', '1000m', '1500m') AND name IS NOT NULL
GROUP BY name
