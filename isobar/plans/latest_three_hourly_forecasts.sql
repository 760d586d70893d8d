-- Reference result of latest_three_hourly_forecasts, in DuckDB SQL over the feed tables.
SELECT * FROM three_hourly_forecasts
QUALIFY row_number() OVER (
  PARTITION BY pc_sect, validity_date_and_time
  ORDER BY issued_at DESC NULLS FIRST, screen_temperature DESC NULLS LAST,
    feels_like_temperature DESC NULLS LAST, wind_speed DESC NULLS LAST, wind_gust DESC NULLS LAST,
    wind_direction DESC NULLS LAST, visibility DESC NULLS LAST, significant_weather DESC NULLS LAST,
    significant_weather_type DESC NULLS LAST, precipitation_probability DESC NULLS LAST,
    point DESC NULLS LAST) = 1
