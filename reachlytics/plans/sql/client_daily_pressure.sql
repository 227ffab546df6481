-- Contacts per client and day, and within the 31 and 91 days ending that day.
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31'),
d AS (SELECT client_id, deployment_date, COUNT(*) AS n FROM p GROUP BY 1, 2)
SELECT client_id, deployment_date, CAST(n AS BIGINT) AS contacts_day,
  CAST(SUM(n) OVER (PARTITION BY client_id ORDER BY deployment_date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS contacts_31d,
  CAST(SUM(n) OVER (PARTITION BY client_id ORDER BY deployment_date RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS contacts_91d
FROM d
