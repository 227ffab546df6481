-- Deployment ids found in more than one row and how the copies differ.
WITH g AS (
  SELECT tactic_id, COUNT(*) AS row_count,
    COUNT(DISTINCT (tactic_id, client_id, campaign_id, campaign_name, deployment_date, channel, creative_id, segment, offer_type,
      response_flag, response_date, conversion_flag, conversion_date, revenue, loaded_at)) AS distinct_rows,
    COUNT(DISTINCT client_id) AS distinct_clients, MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at,
    COUNT(DISTINCT (client_id, deployment_date)) AS identities
  FROM deployments WHERE tactic_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
)
SELECT tactic_id, CAST(row_count AS BIGINT) AS row_count, CAST(distinct_rows AS BIGINT) AS distinct_rows, CAST(distinct_clients AS BIGINT) AS distinct_clients,
  first_loaded_at, last_loaded_at,
  CASE WHEN distinct_rows = 1 THEN 'exact_repeat' WHEN identities = 1 THEN 'versions' ELSE 'id_reuse' END AS kind
FROM g
