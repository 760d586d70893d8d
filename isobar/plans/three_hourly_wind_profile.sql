-- Reference result of three_hourly_wind_profile, in DuckDB SQL over the feed tables.
WITH latest AS (SELECT * FROM three_hourly_forecasts
QUALIFY row_number() OVER (
  PARTITION BY pc_sect, validity_date_and_time
  ORDER BY issued_at DESC NULLS FIRST, screen_temperature DESC NULLS LAST,
    feels_like_temperature DESC NULLS LAST, wind_speed DESC NULLS LAST, wind_gust DESC NULLS LAST,
    wind_direction DESC NULLS LAST, visibility DESC NULLS LAST, significant_weather DESC NULLS LAST,
    significant_weather_type DESC NULLS LAST, precipitation_probability DESC NULLS LAST,
    point DESC NULLS LAST) = 1)
SELECT pc_sect, CAST(validity_date_and_time AS DATE) AS v_date,
  CASE WHEN wind_direction >= 337.5 OR wind_direction < 22.5 THEN 'N' WHEN wind_direction >= 22.5 AND wind_direction < 67.5 THEN 'NE'
         WHEN wind_direction >= 67.5 AND wind_direction < 112.5 THEN 'E' WHEN wind_direction >= 112.5 AND wind_direction < 157.5 THEN 'SE'
         WHEN wind_direction >= 157.5 AND wind_direction < 202.5 THEN 'S' WHEN wind_direction >= 202.5 AND wind_direction < 247.5 THEN 'SW'
         WHEN wind_direction >= 247.5 AND wind_direction < 292.5 THEN 'W' WHEN wind_direction >= 292.5 AND wind_direction < 337.5 THEN 'NW'
         ELSE 'Unknown' END AS wind_direction,
  CASE WHEN wind_speed < 11 THEN 'Light' WHEN wind_speed BETWEEN 11 AND 28 THEN 'Moderate'
         WHEN wind_speed BETWEEN 29 AND 49 THEN 'Strong' ELSE 'Gale' END AS wind_speed_category,
  count(*) AS steps
FROM latest GROUP BY ALL
