-- Reference result of stage_hourly_feed, in DuckDB SQL over the feed tables.
SELECT pc_sect, validity_date_and_time, issued_at, screen_temperature, point FROM hourly_forecasts
