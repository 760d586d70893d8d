-- Reference result of feed_arrival_counts, in DuckDB SQL over the feed tables.
SELECT date_trunc('hour', issued_at) AS issue_hour, count(*) AS rows, count(DISTINCT pc_sect) AS sectors
FROM hourly_forecasts WHERE issued_at IS NOT NULL GROUP BY 1
