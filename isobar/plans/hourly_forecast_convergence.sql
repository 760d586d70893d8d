-- Reference result of hourly_forecast_convergence, in DuckDB SQL over the feed tables.
WITH final AS (
  SELECT pc_sect, validity_date_and_time, screen_temperature AS final_t FROM hourly_forecasts
  QUALIFY row_number() OVER (PARTITION BY pc_sect, validity_date_and_time
                             ORDER BY issued_at DESC NULLS FIRST, screen_temperature DESC NULLS LAST) = 1
)
SELECT CAST(floor((epoch_us(h.validity_date_and_time) - epoch_us(h.issued_at)) / 86400000000.0) AS BIGINT) AS lead_days,
  count(*) AS issues,
  avg(CAST(abs(h.screen_temperature - f.final_t) AS DOUBLE)) AS mean_abs_change,
  CAST(max(abs(h.screen_temperature - f.final_t)) AS DECIMAL(7,2)) AS max_abs_change
FROM hourly_forecasts h
JOIN final f ON h.pc_sect = f.pc_sect AND h.validity_date_and_time = f.validity_date_and_time
WHERE h.issued_at IS NOT NULL AND h.screen_temperature IS NOT NULL AND f.final_t IS NOT NULL
GROUP BY 1
