-- Reference result of streaming_lead_time_monitor, in DuckDB SQL over the feed tables.
WITH leads AS (
  SELECT CAST(issued_at AS DATE) AS issue_date,
    CAST(24 * (validity_date - CAST(issued_at AS DATE)) - hour(issued_at) AS BIGINT) AS lead
  FROM daily_forecasts WHERE issued_at IS NOT NULL
)
SELECT issue_date, count(*) AS rows, min(lead) AS min_lead, max(lead) AS max_lead,
  count(*) FILTER (WHERE lead < 0) AS negative_leads
FROM leads GROUP BY issue_date
