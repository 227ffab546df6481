-- Funnel counted by non-NULL deployment ids, unrounded.
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31')
SELECT campaign_id, campaign_name, channel, offer_type,
  CAST(COUNT(tactic_id) AS BIGINT) AS total_deployments,
  CAST(COUNT(DISTINCT client_id) AS BIGINT) AS unique_clients,
  CAST(SUM(response_flag) AS BIGINT) AS total_responses,
  CAST(SUM(conversion_flag) AS BIGINT) AS total_conversions,
  SUM(revenue) AS total_revenue,
  100.0 * SUM(response_flag) / NULLIF(COUNT(tactic_id), 0) AS response_rate,
  100.0 * SUM(conversion_flag) / NULLIF(COUNT(tactic_id), 0) AS conversion_rate,
  100.0 * SUM(conversion_flag) / NULLIF(SUM(response_flag), 0) AS response_to_conversion_rate,
  AVG(revenue) AS avg_revenue_per_deployment,
  SUM(revenue) / NULLIF(COUNT(DISTINCT client_id), 0) AS revenue_per_client,
  AVG(CASE WHEN response_flag = 1 THEN datediff('day', deployment_date, response_date) END) AS avg_days_to_response,
  AVG(CASE WHEN conversion_flag = 1 THEN datediff('day', deployment_date, conversion_date) END) AS avg_days_to_conversion
FROM p GROUP BY campaign_id, campaign_name, channel, offer_type
