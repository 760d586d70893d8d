-- Reference result of forecast_revision_spread, in DuckDB SQL over the feed tables.
SELECT pc_sect, validity_date, count(DISTINCT issued_at) AS issues,
  min(issued_at) AS first_issue, max(issued_at) AS last_issue,
  CAST(max(max_temperature_day) - min(max_temperature_day) AS DECIMAL(7,2)) AS spread,
  first(max_temperature_day ORDER BY issued_at DESC NULLS FIRST, max_temperature_day DESC NULLS LAST) AS last_value
FROM daily_forecasts GROUP BY pc_sect, validity_date
