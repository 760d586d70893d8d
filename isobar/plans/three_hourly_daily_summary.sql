-- Reference result of three_hourly_daily_summary, in DuckDB SQL over the feed tables.
WITH latest AS (SELECT * FROM three_hourly_forecasts
QUALIFY row_number() OVER (
  PARTITION BY pc_sect, validity_date_and_time
  ORDER BY issued_at DESC NULLS FIRST, screen_temperature DESC NULLS LAST,
    feels_like_temperature DESC NULLS LAST, wind_speed DESC NULLS LAST, wind_gust DESC NULLS LAST,
    wind_direction DESC NULLS LAST, visibility DESC NULLS LAST, significant_weather DESC NULLS LAST,
    significant_weather_type DESC NULLS LAST, precipitation_probability DESC NULLS LAST,
    point DESC NULLS LAST) = 1),
sums AS (
  SELECT pc_sect, CAST(validity_date_and_time AS DATE) AS v_date, count(*) AS steps,
    sum(CAST(screen_temperature * 100 AS BIGINT)) AS s, count(screen_temperature) AS n,
    max(wind_gust) AS max_gust, max(precipitation_probability) AS max_precipitation_probability,
    min(visibility) AS min_visibility
  FROM latest GROUP BY 1, 2
)
SELECT pc_sect, v_date, steps, CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) END AS mean_temperature,
  max_gust, max_precipitation_probability, min_visibility
FROM sums
