-- The de-duplicated log with each deployment's latest correction applied to its outcome columns.
WITH t AS (SELECT DISTINCT * FROM deployments),
u AS (SELECT DISTINCT * FROM outcome_updates WHERE tactic_id IS NOT NULL),
w AS (SELECT * FROM u QUALIFY ROW_NUMBER() OVER (PARTITION BY tactic_id ORDER BY updated_at DESC, update_id DESC) = 1)
SELECT t.tactic_id, t.client_id, t.campaign_id, t.campaign_name, t.deployment_date, t.channel, t.creative_id, t.segment, t.offer_type,
  CASE WHEN w.tactic_id IS NOT NULL THEN w.response_flag ELSE t.response_flag END AS response_flag,
  CASE WHEN w.tactic_id IS NOT NULL THEN w.response_date ELSE t.response_date END AS response_date,
  CASE WHEN w.tactic_id IS NOT NULL THEN w.conversion_flag ELSE t.conversion_flag END AS conversion_flag,
  CASE WHEN w.tactic_id IS NOT NULL THEN w.conversion_date ELSE t.conversion_date END AS conversion_date,
  CASE WHEN w.tactic_id IS NOT NULL THEN w.revenue ELSE t.revenue END AS revenue,
  t.loaded_at
FROM t LEFT JOIN w ON t.tactic_id = w.tactic_id
