-- Rows per table that belong to client C000000000042, directly or through a deployment or treatment of theirs.
WITH d AS (SELECT tactic_id FROM deployments WHERE tactic_id IS NOT NULL GROUP BY 1 HAVING bool_and(COALESCE(client_id = 'C000000000042', FALSE))),
t AS (SELECT trtmnt_id FROM offer_treatments GROUP BY 1 HAVING bool_and(COALESCE(clnt_id = 'C000000000042', FALSE))),
n AS (
  SELECT 'deployments' AS table_name, COUNT(*) AS a, COUNT(*) FILTER (client_id = 'C000000000042') AS r FROM deployments
  UNION ALL SELECT 'deployment_feed', COUNT(*), COUNT(*) FILTER (regexp_matches(line, '^("([^"]|"")*"|[^,"]*),"?C000000000042"?(,|$)')) FROM deployment_feed
  UNION ALL SELECT 'outcome_updates', COUNT(*), COUNT(*) FILTER (tactic_id IN (SELECT tactic_id FROM d)) FROM outcome_updates
  UNION ALL SELECT 'offer_snapshots', COUNT(*), COUNT(*) FILTER (clnt_id = 'C000000000042') FROM offer_snapshots
  UNION ALL SELECT 'offer_treatments', COUNT(*), COUNT(*) FILTER (clnt_id = 'C000000000042') FROM offer_treatments
  UNION ALL SELECT 'treatment_contacts', COUNT(*),
    COUNT(*) FILTER (COALESCE(tactic_id IN (SELECT tactic_id FROM d), FALSE) OR trtmnt_id IN (SELECT trtmnt_id FROM t)) FROM treatment_contacts
)
SELECT table_name, a AS rows_before, r AS rows_removed, a - r AS rows_left FROM n
