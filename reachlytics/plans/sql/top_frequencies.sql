-- The ten cells with the highest average revenue.
WITH o AS (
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
),
g AS (
  SELECT channel, contacts_last_30d, COUNT(*) AS n,
    SUM(response_flag) AS r, COUNT(response_flag) AS rm, SUM(conversion_flag) AS c, COUNT(conversion_flag) AS cm,
    AVG(revenue) AS avg_rev, STDDEV_SAMP(revenue) AS sd
  FROM f GROUP BY channel, contacts_last_30d HAVING COUNT(*) >= 100
),
b AS (
  SELECT *, FIRST_VALUE(c) OVER (PARTITION BY channel ORDER BY contacts_last_30d) AS c0,
    FIRST_VALUE(cm) OVER (PARTITION BY channel ORDER BY contacts_last_30d) AS cm0
  FROM g
)
SELECT channel, contacts_last_30d, CAST(n AS BIGINT) AS sample_size,
  round((100.0 * r / NULLIF(rm, 0)) + sign(100.0 * r / NULLIF(rm, 0)) * 1e-9, 2) AS response_rate,
  round((100.0 * c / NULLIF(cm, 0)) + sign(100.0 * c / NULLIF(cm, 0)) * 1e-9, 2) AS conversion_rate,
  round((avg_rev) + sign(avg_rev) * 1e-9, 2) AS avg_revenue,
  round((sd) + sign(sd) * 1e-9, 2) AS revenue_std,
  round((100.0 * (c * cm0 - c0 * cm) / NULLIF(cm * c0, 0)) + sign(100.0 * (c * cm0 - c0 * cm) / NULLIF(cm * c0, 0)) * 1e-9, 2) AS conversion_lift_pct,
  CAST(RANK() OVER (PARTITION BY channel ORDER BY avg_rev DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM b
)
SELECT * FROM o ORDER BY avg_revenue DESC NULLS LAST, channel ASC NULLS FIRST, contacts_last_30d ASC LIMIT 10
