-- Per campaign and month: contacts, contacts to clients the campaign reached in the 30 days before, and the share.
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31' AND client_id IS NOT NULL),
d AS (SELECT client_id, campaign_id, deployment_date, COUNT(*) AS n FROM p GROUP BY 1, 2, 3),
w AS (SELECT *, COALESCE(SUM(n) OVER (PARTITION BY client_id, campaign_id ORDER BY deployment_date
        RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS before FROM d)
SELECT campaign_id, strftime(deployment_date, '%Y-%m') AS year_month, CAST(SUM(n) AS BIGINT) AS contacts,
  CAST(SUM(CASE WHEN before > 0 THEN n ELSE 0 END) AS BIGINT) AS repeat_contacts,
  round((100.0 * SUM(CASE WHEN before > 0 THEN n ELSE 0 END) / SUM(n)) + 1e-9, 2) AS repeat_share
FROM w GROUP BY 1, 2
