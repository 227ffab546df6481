-- Per campaign and day: volume, outcomes and a trailing seven-day contact total.
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31'),
d AS (SELECT campaign_id, deployment_date, COUNT(*) AS n, SUM(response_flag) AS r, SUM(conversion_flag) AS c, SUM(revenue) AS v FROM p GROUP BY 1, 2)
SELECT campaign_id, deployment_date, CAST(n AS BIGINT) AS contacts, CAST(r AS BIGINT) AS responses, CAST(c AS BIGINT) AS conversions, v AS revenue,
  CAST(SUM(n) OVER (PARTITION BY campaign_id ORDER BY deployment_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS contacts_7d
FROM d
