-- Responses per campaign and creative against the campaign's usual rate on the same channels.
WITH c AS (
{{clean_deployments}}
),
p AS (
  SELECT campaign_id, creative_id, upper(trim(channel)) AS ch, response_flag AS r
  FROM c WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31' AND campaign_id IS NOT NULL AND response_flag IN (0, 1)
),
e AS (SELECT *, AVG(r) OVER (PARTITION BY campaign_id, ch) AS usual FROM p)
SELECT campaign_id, creative_id, COUNT(*) AS contacts, CAST(SUM(r) AS BIGINT) AS responses, SUM(usual) AS expected_responses,
  100 * SUM(r) / NULLIF(SUM(usual), 0) AS response_index
FROM e GROUP BY 1, 2
