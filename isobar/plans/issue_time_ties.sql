-- Reference result of issue_time_ties, in DuckDB SQL over the feed tables.
WITH newest AS (
  SELECT * FROM daily_forecasts
  QUALIFY rank() OVER (PARTITION BY pc_sect, validity_date ORDER BY issued_at DESC NULLS FIRST) = 1
),
variants AS (SELECT DISTINCT * FROM newest)
SELECT pc_sect, validity_date, max(issued_at) AS issued_at, count(*) AS variants
FROM variants GROUP BY pc_sect, validity_date HAVING count(*) >= 2
