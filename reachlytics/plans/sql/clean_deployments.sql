-- The log without exact repeats, keeping the latest loaded version of each (id, client, date).
WITH u AS (SELECT DISTINCT * FROM deployments)
SELECT * FROM u WHERE tactic_id IS NULL
UNION ALL
SELECT * EXCLUDE (latest) FROM (
  SELECT *, MAX(loaded_at) OVER (PARTITION BY tactic_id, client_id, deployment_date) AS latest FROM u WHERE tactic_id IS NOT NULL
) WHERE loaded_at = latest
