-- Clients shared by each pair of campaigns.
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31'),
cc AS (SELECT DISTINCT campaign_id, client_id FROM p WHERE campaign_id IS NOT NULL AND client_id IS NOT NULL),
n AS (SELECT campaign_id, COUNT(*) AS k FROM cc GROUP BY 1)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, CAST(COUNT(*) AS BIGINT) AS shared_clients,
  CAST(ANY_VALUE(na.k) AS BIGINT) AS clients_a, CAST(ANY_VALUE(nb.k) AS BIGINT) AS clients_b
FROM cc a JOIN cc b ON a.client_id = b.client_id AND a.campaign_id < b.campaign_id
JOIN n na ON na.campaign_id = a.campaign_id JOIN n nb ON nb.campaign_id = b.campaign_id
GROUP BY 1, 2
