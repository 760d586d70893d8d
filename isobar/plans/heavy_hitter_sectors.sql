-- Reference result of heavy_hitter_sectors, in DuckDB SQL over the feed tables.
WITH counts AS (SELECT pc_sect, count(*) AS n FROM hourly_forecasts GROUP BY pc_sect),
total AS (SELECT sum(n) AS t FROM counts)
SELECT pc_sect, CAST(n AS DOUBLE) AS approx_rows, n / CAST(t AS DOUBLE) AS share
FROM counts, total WHERE pc_sect IS NOT NULL AND n / CAST(t AS DOUBLE) >= 0.01
