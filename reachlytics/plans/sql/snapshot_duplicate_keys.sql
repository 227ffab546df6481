-- Keys repeated within one load day of the snapshot table.
SELECT effect_date, clnt_id, offr_id, CAST(COUNT(*) AS BIGINT) AS copies,
  CAST(COUNT(DISTINCT (clnt_id, offr_id, offr_sts, offr_amt, last_updt_ts, effect_date)) AS BIGINT) AS distinct_rows,
  CAST(COUNT(DISTINCT offr_sts) AS BIGINT) AS distinct_statuses
FROM offer_snapshots GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
