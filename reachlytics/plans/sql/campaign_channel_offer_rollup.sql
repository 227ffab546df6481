-- Contacts and outcomes at four rollup levels.
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31')
SELECT CAST(GROUPING(campaign_id) + GROUPING(channel) + GROUPING(offer_type) AS INTEGER) AS level, campaign_id, channel, offer_type,
  CAST(COUNT(*) AS BIGINT) AS contacts, CAST(SUM(response_flag) AS BIGINT) AS responses, CAST(SUM(conversion_flag) AS BIGINT) AS conversions, SUM(revenue) AS revenue
FROM p GROUP BY ROLLUP (campaign_id, channel, offer_type)
