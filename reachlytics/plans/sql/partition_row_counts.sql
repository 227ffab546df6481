-- Rows, distinct and repeated keys per calendar day of the snapshot table.
WITH k AS (SELECT effect_date, clnt_id, offr_id, COUNT(*) AS c FROM offer_snapshots GROUP BY ALL),
d AS (SELECT effect_date, SUM(c) AS rows, COUNT(*) AS dk, COUNT(*) FILTER (WHERE c > 1) AS rk FROM k GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(MIN(effect_date), MAX(effect_date), INTERVAL 1 DAY)) AS DATE) AS effect_date FROM offer_snapshots)
SELECT cal.effect_date, CAST(COALESCE(rows, 0) AS BIGINT) AS rows, CAST(COALESCE(dk, 0) AS BIGINT) AS distinct_keys,
  CAST(COALESCE(rk, 0) AS BIGINT) AS repeated_keys, COALESCE(rows, 0) = 0 AS is_empty
FROM cal LEFT JOIN d USING (effect_date)
