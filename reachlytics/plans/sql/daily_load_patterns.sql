-- The loading verdict of every day of the snapshot table against the calendar day before.
WITH k AS (SELECT DISTINCT effect_date, clnt_id, offr_id FROM offer_snapshots),
r AS (SELECT effect_date, COUNT(*) AS c FROM offer_snapshots GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(MIN(effect_date) + 1, MAX(effect_date), INTERVAL 1 DAY)) AS DATE) AS d FROM offer_snapshots),
x AS (
  SELECT cal.d,
    COALESCE((SELECT c FROM r WHERE r.effect_date = cal.d - 1), 0) AS old_rows,
    COALESCE((SELECT c FROM r WHERE r.effect_date = cal.d), 0) AS new_rows,
    (SELECT COUNT(*) FROM (SELECT clnt_id, offr_id FROM k WHERE effect_date = cal.d INTERSECT SELECT clnt_id, offr_id FROM k WHERE effect_date = cal.d - 1)) AS overlap,
    (SELECT COUNT(*) FROM (SELECT clnt_id, offr_id FROM k WHERE effect_date = cal.d EXCEPT SELECT clnt_id, offr_id FROM k WHERE effect_date = cal.d - 1)) AS only_in_new,
    (SELECT COUNT(*) FROM (SELECT clnt_id, offr_id FROM k WHERE effect_date = cal.d - 1 EXCEPT SELECT clnt_id, offr_id FROM k WHERE effect_date = cal.d)) AS only_in_old
  FROM cal
)
SELECT d AS new_date, CAST(d - 1 AS DATE) AS old_date, CAST(old_rows AS BIGINT) AS old_rows, CAST(new_rows AS BIGINT) AS new_rows,
  CAST(overlap AS BIGINT) AS overlap, CAST(only_in_new AS BIGINT) AS only_in_new, CAST(only_in_old AS BIGINT) AS only_in_old, CASE WHEN overlap > 0 AND only_in_new > 0 THEN 'snapshot' WHEN overlap = 0 THEN 'append' ELSE 'inconclusive' END AS pattern,
  CASE WHEN overlap > 0 AND only_in_new > 0 THEN 'latest_partition' WHEN overlap = 0 THEN 'date_range' ELSE 'investigate' END AS read_strategy
FROM x
