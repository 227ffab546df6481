-- Kaplan-Meier curve of days to respond per campaign, over the cleaned period rows.
WITH c AS (
{{clean_deployments}}
),
o AS (
  SELECT campaign_id,
    response_flag = 1 AND response_date BETWEEN deployment_date AND DATE '2025-08-31' AS answered,
    response_flag = 0 OR (response_flag = 1 AND response_date > DATE '2025-08-31') AS waiting,
    response_date - deployment_date AS took, DATE '2025-08-31' - deployment_date AS watched
  FROM c WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31'
),
e AS (SELECT campaign_id, COALESCE(answered, FALSE) AS a, CASE WHEN answered THEN took ELSE watched END AS d FROM o WHERE answered OR waiting),
k AS (SELECT campaign_id, d, COUNT(*) AS n FROM e WHERE a GROUP BY 1, 2),
r AS (SELECT k.campaign_id, k.d, k.n, (SELECT COUNT(*) FROM e WHERE e.campaign_id IS NOT DISTINCT FROM k.campaign_id AND e.d >= k.d) AS risk FROM k)
SELECT campaign_id, CAST(d AS INTEGER) AS days, risk AS at_risk, n AS answered,
  1 - product(1 - n / risk) OVER (PARTITION BY campaign_id ORDER BY d) AS answered_share
FROM r
