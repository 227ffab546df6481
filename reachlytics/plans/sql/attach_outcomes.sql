-- Frequency features joined to the period rows on the deployment id.
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31'),
f AS (
  SELECT *,
    CAST(datediff('day', LAG(deployment_date) OVER w, deployment_date) AS INTEGER) AS days_since_last_contact,
    CAST(ROW_NUMBER() OVER w AS INTEGER) AS contact_number,
    CAST(COUNT(*) OVER (PARTITION BY client_id ORDER BY deployment_date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW) - 1 AS BIGINT) AS contacts_last_30d,
    CAST(COUNT(*) OVER (PARTITION BY client_id ORDER BY deployment_date RANGE BETWEEN INTERVAL 60 DAY PRECEDING AND CURRENT ROW) - 1 AS BIGINT) AS contacts_last_60d,
    CAST(COUNT(*) OVER (PARTITION BY client_id ORDER BY deployment_date RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND CURRENT ROW) - 1 AS BIGINT) AS contacts_last_90d
  FROM p
  WINDOW w AS (PARTITION BY client_id ORDER BY deployment_date, tactic_id NULLS LAST, client_id NULLS FIRST, campaign_id NULLS FIRST, campaign_name NULLS FIRST, channel NULLS FIRST, creative_id NULLS FIRST, segment NULLS FIRST, offer_type NULLS FIRST, response_flag NULLS FIRST, response_date NULLS FIRST, conversion_flag NULLS FIRST, conversion_date NULLS FIRST, revenue NULLS FIRST, loaded_at NULLS FIRST)
)
SELECT f.tactic_id, f.client_id, f.deployment_date, f.contacts_last_30d, p.channel, p.response_flag, p.conversion_flag, p.revenue
FROM f JOIN p ON f.tactic_id = p.tactic_id
