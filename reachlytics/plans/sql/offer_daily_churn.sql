-- Pairs added, removed and kept per loaded day against the previous loaded day.
WITH days AS (SELECT effect_date, LAG(effect_date) OVER (ORDER BY effect_date) AS prev FROM (SELECT DISTINCT effect_date FROM offer_snapshots)),
p AS (SELECT DISTINCT clnt_id, offr_id, effect_date FROM offer_snapshots WHERE clnt_id IS NOT NULL AND offr_id IS NOT NULL)
SELECT d.effect_date, d.prev AS previous_date,
  CAST((SELECT COUNT(*) FROM (SELECT clnt_id, offr_id FROM p WHERE effect_date = d.effect_date EXCEPT SELECT clnt_id, offr_id FROM p WHERE effect_date = d.prev)) AS BIGINT) AS added,
  CAST((SELECT COUNT(*) FROM (SELECT clnt_id, offr_id FROM p WHERE effect_date = d.prev EXCEPT SELECT clnt_id, offr_id FROM p WHERE effect_date = d.effect_date)) AS BIGINT) AS removed,
  CAST((SELECT COUNT(*) FROM (SELECT clnt_id, offr_id FROM p WHERE effect_date = d.effect_date INTERSECT SELECT clnt_id, offr_id FROM p WHERE effect_date = d.prev)) AS BIGINT) AS kept
FROM days d WHERE d.prev IS NOT NULL
