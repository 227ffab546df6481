-- Responses per 30-day contact count against what the same clients give on average.
WITH log AS (
{{clean_deployments}}
),
f AS (
  SELECT client_id, response_flag, CAST(COUNT(*) OVER (PARTITION BY client_id ORDER BY deployment_date
    RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW) - 1 AS BIGINT) AS contacts_last_30d
  FROM log WHERE client_id IS NOT NULL AND deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31'
),
k AS (SELECT * FROM f WHERE response_flag IN (0, 1)),
own AS (SELECT client_id, AVG(response_flag) AS rate FROM k GROUP BY 1 HAVING COUNT(DISTINCT contacts_last_30d) > 1)
SELECT contacts_last_30d, CAST(COUNT(*) AS BIGINT) AS contacts, CAST(COUNT(DISTINCT client_id) AS BIGINT) AS clients,
  CAST(SUM(response_flag) AS BIGINT) AS responses, SUM(rate) AS expected_responses,
  100.0 * SUM(response_flag) / NULLIF(SUM(rate), 0) AS response_index
FROM k JOIN own USING (client_id) GROUP BY 1
