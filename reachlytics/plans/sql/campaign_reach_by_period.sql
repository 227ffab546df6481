-- Distinct clients per campaign for every run of its months, counted from the contact rows.
WITH p AS (
  SELECT campaign_id, client_id, response_flag, strftime(deployment_date, '%Y-%m') AS m
  FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31'
),
k AS (SELECT DISTINCT campaign_id, m FROM p)
SELECT a.campaign_id, a.m AS from_month, b.m AS to_month, COUNT(*) AS contacts, COUNT(DISTINCT client_id) AS unique_clients,
  COUNT(DISTINCT CASE WHEN response_flag = 1 THEN client_id END) AS responding_clients
FROM k a JOIN k b ON a.campaign_id IS NOT DISTINCT FROM b.campaign_id AND a.m <= b.m
JOIN p ON p.campaign_id IS NOT DISTINCT FROM a.campaign_id AND p.m BETWEEN a.m AND b.m
GROUP BY 1, 2, 3
