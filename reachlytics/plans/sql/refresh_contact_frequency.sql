-- Contacts per client and day with rolling counts, over the whole log.
WITH d AS (SELECT client_id, deployment_date, COUNT(*) AS n FROM deployments WHERE deployment_date IS NOT NULL GROUP BY 1, 2)
SELECT client_id, deployment_date, n AS contacts,
  CAST(SUM(n) OVER (w RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW) - 1 AS BIGINT) AS contacts_last_30d,
  CAST(SUM(n) OVER (w RANGE BETWEEN INTERVAL 60 DAY PRECEDING AND CURRENT ROW) - 1 AS BIGINT) AS contacts_last_60d,
  CAST(SUM(n) OVER (w RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND CURRENT ROW) - 1 AS BIGINT) AS contacts_last_90d,
  CAST(deployment_date - LAG(deployment_date) OVER w AS INTEGER) AS days_since_last_contact_day
FROM d WINDOW w AS (PARTITION BY client_id ORDER BY deployment_date)
