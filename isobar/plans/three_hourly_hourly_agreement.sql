-- Reference result of three_hourly_hourly_agreement, in DuckDB SQL over the feed tables.
WITH steps AS (
  SELECT pc_sect, validity_date_and_time, screen_temperature AS t3 FROM three_hourly_forecasts
  QUALIFY row_number() OVER (PARTITION BY pc_sect, validity_date_and_time
                             ORDER BY issued_at DESC NULLS FIRST, screen_temperature DESC NULLS LAST) = 1
),
hours AS (
  SELECT pc_sect, validity_date_and_time, screen_temperature AS t1 FROM hourly_forecasts
  QUALIFY row_number() OVER (PARTITION BY pc_sect, validity_date_and_time
                             ORDER BY issued_at DESC NULLS FIRST, screen_temperature DESC NULLS LAST) = 1
)
SELECT s.pc_sect, count(*) AS matched_steps,
  avg(CAST(abs(s.t3 - h.t1) AS DOUBLE)) AS mean_abs_difference,
  CAST(max(abs(s.t3 - h.t1)) AS DECIMAL(7,2)) AS max_abs_difference
FROM steps s JOIN hours h ON s.pc_sect = h.pc_sect AND s.validity_date_and_time = h.validity_date_and_time
WHERE s.t3 IS NOT NULL AND h.t1 IS NOT NULL
GROUP BY s.pc_sect
