-- Reference result of quarantine_bad_rows, in DuckDB SQL over the feed tables.
SELECT pc_sect, validity_date, issued_at, 'null_sector' AS reason FROM daily_forecasts WHERE pc_sect IS NULL
UNION ALL SELECT pc_sect, validity_date, issued_at, 'null_issue' FROM daily_forecasts WHERE issued_at IS NULL
UNION ALL SELECT pc_sect, validity_date, issued_at, 'bad_point' FROM daily_forecasts
  WHERE point IS NULL OR NOT regexp_full_match(point, '^\s*POINT\s*\(\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s*\)\s*$')
UNION ALL SELECT pc_sect, validity_date, issued_at, 'bearing_out_of_range' FROM daily_forecasts
  WHERE coalesce(wind_direction_approx_local_midday < 0 OR wind_direction_approx_local_midday > 360, false)
     OR coalesce(wind_direction_approx_local_midnight < 0 OR wind_direction_approx_local_midnight > 360, false)
UNION ALL SELECT pc_sect, validity_date, issued_at, 'code_without_label' FROM daily_forecasts
  WHERE (significant_weather_day IS NOT NULL AND significant_weather_type_day IS NULL)
     OR (significant_weather_night IS NOT NULL AND significant_weather_type_night IS NULL)
