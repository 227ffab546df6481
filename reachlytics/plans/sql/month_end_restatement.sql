-- The contact log rebuilt at each of 18 month ends, and its figures per contact month.
WITH m AS (SELECT last_day(DATE '2024-03-01' + to_months(CAST(i AS INTEGER))) AS m FROM range(18) r(i)),
u AS (SELECT DISTINCT * FROM deployments),
k AS (SELECT m, u.* FROM u JOIN m ON CAST(loaded_at AS DATE) <= m),
c AS (
  SELECT * FROM k WHERE tactic_id IS NULL
  UNION ALL
  SELECT * FROM k WHERE tactic_id IS NOT NULL
  QUALIFY loaded_at = MAX(loaded_at) OVER (PARTITION BY m, tactic_id, client_id, deployment_date)
),
f AS (
  SELECT m, o.* FROM outcome_updates o JOIN m ON CAST(updated_at AS DATE) <= m WHERE tactic_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m, tactic_id ORDER BY updated_at DESC, update_id DESC) = 1
),
l AS (
  SELECT DISTINCT c.m, c.tactic_id, client_id, campaign_id, campaign_name, deployment_date, channel, creative_id, segment, offer_type, loaded_at,
    CASE WHEN f.m IS NULL THEN c.response_flag ELSE f.response_flag END AS rf, CASE WHEN f.m IS NULL THEN c.response_date ELSE f.response_date END AS rd,
    CASE WHEN f.m IS NULL THEN c.conversion_flag ELSE f.conversion_flag END AS cf, CASE WHEN f.m IS NULL THEN c.conversion_date ELSE f.conversion_date END AS cd,
    CASE WHEN f.m IS NULL THEN c.revenue ELSE f.revenue END AS rev
  FROM c LEFT JOIN f ON f.m = c.m AND f.tactic_id = c.tactic_id
)
SELECT strftime(deployment_date, '%Y-%m') AS contact_month, m AS known_at, COUNT(*) AS contacts, COUNT(*) FILTER (rf = 1) AS responses,
  COUNT(*) FILTER (cf = 1) AS conversions, COALESCE(SUM(CAST(rev AS DECIMAL(24, 8))), 0) AS revenue
FROM l WHERE deployment_date >= DATE '2024-03-01' AND strftime(deployment_date, '%Y-%m') <= strftime(m, '%Y-%m')
GROUP BY 1, 2
