-- The ten best campaign rows by conversion rate among those with 1,000+ deployments.
WITH c AS (
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31')
SELECT campaign_id, campaign_name, channel, offer_type,
  CAST(COUNT(DISTINCT tactic_id) AS BIGINT) AS total_deployments,
  CAST(COUNT(DISTINCT client_id) AS BIGINT) AS unique_clients,
  CAST(SUM(response_flag) AS BIGINT) AS total_responses,
  CAST(SUM(conversion_flag) AS BIGINT) AS total_conversions,
  SUM(revenue) AS total_revenue,
  round((100.0 * SUM(response_flag) / NULLIF(COUNT(*), 0)) + sign(100.0 * SUM(response_flag) / NULLIF(COUNT(*), 0)) * 1e-9, 2) AS response_rate,
  round((100.0 * SUM(conversion_flag) / NULLIF(COUNT(*), 0)) + sign(100.0 * SUM(conversion_flag) / NULLIF(COUNT(*), 0)) * 1e-9, 2) AS conversion_rate,
  round((100.0 * SUM(conversion_flag) / NULLIF(SUM(response_flag), 0)) + sign(100.0 * SUM(conversion_flag) / NULLIF(SUM(response_flag), 0)) * 1e-9, 2) AS response_to_conversion_rate,
  round((AVG(revenue)) + sign(AVG(revenue)) * 1e-9, 2) AS avg_revenue_per_deployment,
  round((SUM(revenue) / NULLIF(COUNT(DISTINCT client_id), 0)) + sign(SUM(revenue) / NULLIF(COUNT(DISTINCT client_id), 0)) * 1e-9, 2) AS revenue_per_client,
  round((AVG(CASE WHEN response_flag = 1 THEN datediff('day', deployment_date, response_date) END)) + sign(AVG(CASE WHEN response_flag = 1 THEN datediff('day', deployment_date, response_date) END)) * 1e-9, 1) AS avg_days_to_response,
  round((AVG(CASE WHEN conversion_flag = 1 THEN datediff('day', deployment_date, conversion_date) END)) + sign(AVG(CASE WHEN conversion_flag = 1 THEN datediff('day', deployment_date, conversion_date) END)) * 1e-9, 1) AS avg_days_to_conversion
FROM p GROUP BY campaign_id, campaign_name, channel, offer_type
)
SELECT 'Top 10 Campaigns by Conversion Rate' AS report_section, campaign_id, campaign_name, channel, offer_type,
  total_deployments, unique_clients, response_rate, conversion_rate, total_revenue
FROM c WHERE total_deployments >= 1000
ORDER BY conversion_rate DESC NULLS LAST, campaign_id NULLS FIRST, campaign_name NULLS FIRST, channel NULLS FIRST, offer_type NULLS FIRST
LIMIT 10
