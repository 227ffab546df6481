-- The partition comparison with its loading verdict.
WITH o AS (SELECT * FROM offer_snapshots WHERE effect_date = DATE '2025-08-19'), n AS (SELECT * FROM offer_snapshots WHERE effect_date = DATE '2025-08-20'), x AS (SELECT CAST((SELECT COUNT(*) FROM o) AS BIGINT) AS old_rows, CAST((SELECT COUNT(*) FROM n) AS BIGINT) AS new_rows,
  CAST((SELECT COUNT(*) FROM (SELECT clnt_id, offr_id FROM n INTERSECT SELECT clnt_id, offr_id FROM o)) AS BIGINT) AS overlap,
  CAST((SELECT COUNT(*) FROM (SELECT clnt_id, offr_id FROM n EXCEPT SELECT clnt_id, offr_id FROM o)) AS BIGINT) AS only_in_new,
  CAST((SELECT COUNT(*) FROM (SELECT clnt_id, offr_id FROM o EXCEPT SELECT clnt_id, offr_id FROM n)) AS BIGINT) AS only_in_old)
SELECT *, CASE WHEN overlap > 0 AND only_in_new > 0 THEN 'snapshot' WHEN overlap = 0 THEN 'append' ELSE 'inconclusive' END AS pattern,
  CASE WHEN overlap > 0 AND only_in_new > 0 THEN 'latest_partition' WHEN overlap = 0 THEN 'date_range' ELSE 'investigate' END AS read_strategy FROM x
