-- Reference result of feed_freshness, in DuckDB SQL over the feed tables.
SELECT 'daily' AS feed, pc_sect, max(issued_at) AS newest_issue, count(DISTINCT issued_at) AS issues,
  min(validity_date) AS first_validity, max(validity_date) AS last_validity, count(*) AS rows
FROM daily_forecasts GROUP BY pc_sect
UNION ALL
SELECT 'hourly', pc_sect, max(issued_at), count(DISTINCT issued_at),
  min(CAST(validity_date_and_time AS DATE)), max(CAST(validity_date_and_time AS DATE)), count(*)
FROM hourly_forecasts GROUP BY pc_sect
UNION ALL
SELECT 'three_hourly', pc_sect, max(issued_at), count(DISTINCT issued_at),
  min(CAST(validity_date_and_time AS DATE)), max(CAST(validity_date_and_time AS DATE)), count(*)
FROM three_hourly_forecasts GROUP BY pc_sect
