-- Reference result of forecast_revision_history, in DuckDB SQL over the feed tables.
WITH issues AS (
  SELECT pc_sect, validity_date, issued_at AS valid_from, min(max_temperature_day) AS max_temperature_day
  FROM daily_forecasts WHERE pc_sect IS NOT NULL AND issued_at IS NOT NULL
  GROUP BY pc_sect, validity_date, issued_at
)
SELECT pc_sect, validity_date, valid_from,
  lead(valid_from) OVER (PARTITION BY pc_sect, validity_date ORDER BY valid_from) AS valid_to,
  lead(valid_from) OVER (PARTITION BY pc_sect, validity_date ORDER BY valid_from) IS NULL AS is_current,
  max_temperature_day
FROM issues
