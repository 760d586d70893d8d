-- Reference result of stage_three_hourly_feed, in DuckDB SQL over the feed tables.
SELECT * FROM three_hourly_forecasts
