-- The summary row with NULL counted as one more distinct value.
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31')
SELECT 'Campaign Performance Executive Summary' AS report_title, TIMESTAMP '2025-08-31 00:00:00' AS generated_at,
  CAST((COUNT(DISTINCT tactic_id) + MAX(CASE WHEN tactic_id IS NULL THEN 1 ELSE 0 END)) AS BIGINT) AS total_deployments,
  CAST((COUNT(DISTINCT client_id) + MAX(CASE WHEN client_id IS NULL THEN 1 ELSE 0 END)) AS BIGINT) AS unique_clients,
  CAST((COUNT(DISTINCT campaign_id) + MAX(CASE WHEN campaign_id IS NULL THEN 1 ELSE 0 END)) AS BIGINT) AS total_campaigns,
  round((100.0 * AVG(response_flag)) + sign(100.0 * AVG(response_flag)) * 1e-9, 2) AS overall_response_rate,
  round((100.0 * AVG(conversion_flag)) + sign(100.0 * AVG(conversion_flag)) * 1e-9, 2) AS overall_conversion_rate,
  SUM(revenue) AS total_revenue,
  CAST(COUNT(*) AS BIGINT) AS total_rows
FROM p
