-- Reference result of latest_hourly_forecasts, in DuckDB SQL over the feed tables.
SELECT * FROM hourly_forecasts
QUALIFY row_number() OVER (
  PARTITION BY pc_sect, validity_date_and_time
  ORDER BY issued_at DESC NULLS FIRST, screen_temperature DESC NULLS LAST, point DESC NULLS LAST) = 1
