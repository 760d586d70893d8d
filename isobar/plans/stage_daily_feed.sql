-- Reference result of stage_daily_feed, in DuckDB SQL over the feed tables.
SELECT * FROM daily_forecasts
