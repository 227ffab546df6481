-- Per channel: client-days with more than 3 contacts of that channel within 7 days.
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31'),
d AS (SELECT client_id, channel, deployment_date, COUNT(*) AS n FROM p WHERE client_id IS NOT NULL GROUP BY 1, 2, 3),
w AS (SELECT *, SUM(n) OVER (PARTITION BY client_id, channel ORDER BY deployment_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS c FROM d)
SELECT channel, CAST(COUNT(*) FILTER (WHERE c > 3) AS BIGINT) AS breach_days,
  CAST(COUNT(DISTINCT client_id) FILTER (WHERE c > 3) AS BIGINT) AS clients_breaching,
  CAST(MAX(c) AS BIGINT) AS max_window_count
FROM w GROUP BY channel HAVING COUNT(*) FILTER (WHERE c > 3) > 0
