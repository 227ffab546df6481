-- Conversions and revenue split equally over the client's touches in the 30 days up to each conversion.
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31'),
e AS (SELECT client_id, conversion_date AS d, COALESCE(revenue, 0) AS v, ROW_NUMBER() OVER () AS eid FROM p
      WHERE conversion_flag = 1 AND conversion_date IS NOT NULL AND client_id IS NOT NULL),
t AS (SELECT client_id, deployment_date, campaign_id FROM p WHERE client_id IS NOT NULL),
m AS (SELECT e.eid, e.v, t.campaign_id, COUNT(*) OVER (PARTITION BY e.eid) AS k FROM e JOIN t ON t.client_id = e.client_id
      AND t.deployment_date BETWEEN e.d - 30 AND e.d)
SELECT campaign_id, SUM(1.0 / k) AS credited_conversions, SUM(v / k) AS credited_revenue FROM m GROUP BY 1
