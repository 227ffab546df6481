-- Clients with 8 or more contacts within [d - 30, d] for some contact day d.
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31'),
d AS (SELECT client_id, deployment_date, COUNT(*) AS n FROM p WHERE client_id IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, SUM(n) OVER (PARTITION BY client_id ORDER BY deployment_date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW) AS c FROM d),
g AS (SELECT client_id, MAX(c) AS peak, SUM(n) AS total FROM w GROUP BY 1)
SELECT g.client_id, CAST(peak AS BIGINT) AS peak_contacts,
  (SELECT MIN(deployment_date) FROM w WHERE w.client_id = g.client_id AND w.c = g.peak) AS peak_date,
  CAST(total AS BIGINT) AS total_contacts
FROM g WHERE peak >= 8
