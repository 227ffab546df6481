-- Monthly volume, rates, revenue and growth per campaign.
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31'),
g AS (
  SELECT strftime(deployment_date, '%Y-%m') AS year_month, campaign_id, COUNT(*) AS n, COUNT(DISTINCT client_id) AS uc,
    SUM(response_flag) AS r, COUNT(response_flag) AS rm, SUM(conversion_flag) AS c, COUNT(conversion_flag) AS cm, SUM(revenue) AS v
  FROM p GROUP BY 1, 2
),
l AS (SELECT *, LAG(n) OVER (PARTITION BY campaign_id ORDER BY year_month) AS prev FROM g)
SELECT year_month, campaign_id, CAST(n AS BIGINT) AS deployments, CAST(uc AS BIGINT) AS unique_clients,
  round((100.0 * r / NULLIF(n, 0)) + sign(100.0 * r / NULLIF(n, 0)) * 1e-9, 2) AS response_rate,
  round((100.0 * c / NULLIF(n, 0)) + sign(100.0 * c / NULLIF(n, 0)) * 1e-9, 2) AS conversion_rate,
  v AS total_revenue,
  CAST(prev AS BIGINT) AS prev_month_deployments,
  round((100.0 * (n - prev) / NULLIF(prev, 0)) + sign(100.0 * (n - prev) / NULLIF(prev, 0)) * 1e-9, 2) AS deployment_growth_pct
FROM l
