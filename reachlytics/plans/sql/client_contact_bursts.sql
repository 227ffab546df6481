-- Bursts of each client's contacts separated by more than 7 quiet days.
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31'),
d AS (SELECT client_id, deployment_date, COUNT(*) AS n, SUM(response_flag) AS r FROM p WHERE client_id IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, CASE WHEN LAG(deployment_date) OVER (PARTITION BY client_id ORDER BY deployment_date) IS NULL
      OR datediff('day', LAG(deployment_date) OVER (PARTITION BY client_id ORDER BY deployment_date), deployment_date) > 7 THEN 1 ELSE 0 END AS s FROM d),
b AS (SELECT *, SUM(s) OVER (PARTITION BY client_id ORDER BY deployment_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst FROM g)
SELECT client_id, MIN(deployment_date) AS burst_start, MAX(deployment_date) AS burst_end, CAST(SUM(n) AS BIGINT) AS contacts, CAST(SUM(r) AS BIGINT) AS responses
FROM b GROUP BY client_id, burst
