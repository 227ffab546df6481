-- Conversions and revenue credited to the client's touches on the latest touch day on or before each conversion.
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31'),
e AS (SELECT client_id, conversion_date AS d, COALESCE(revenue, 0) AS v, ROW_NUMBER() OVER () AS eid FROM p
      WHERE conversion_flag = 1 AND conversion_date IS NOT NULL AND client_id IS NOT NULL),
t AS (SELECT client_id, deployment_date, campaign_id FROM p WHERE client_id IS NOT NULL),
l AS (SELECT e.eid, e.client_id, e.v, (SELECT MAX(deployment_date) FROM t WHERE t.client_id = e.client_id AND t.deployment_date <= e.d) AS ld FROM e),
m AS (SELECT l.eid, l.v, t.campaign_id, COUNT(*) OVER (PARTITION BY l.eid) AS k FROM l JOIN t ON t.client_id = l.client_id AND t.deployment_date = l.ld)
SELECT campaign_id, SUM(1.0 / k) AS credited_conversions, SUM(v / k) AS credited_revenue FROM m GROUP BY 1
