-- Differences between every loaded snapshot day and the loaded day before.
WITH d AS (SELECT effect_date, LAG(effect_date) OVER (ORDER BY effect_date) AS old_date FROM (SELECT DISTINCT effect_date FROM offer_snapshots)),
s AS (
  SELECT effect_date, clnt_id, offr_id, upper(trim(offr_sts)) AS st, offr_amt AS amt
  FROM offer_snapshots WHERE clnt_id IS NOT NULL AND offr_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY effect_date, clnt_id, offr_id
    ORDER BY last_updt_ts DESC, st DESC NULLS LAST, amt DESC NULLS LAST) = 1
),
n AS (SELECT s.*, d.old_date FROM s JOIN d USING (effect_date) WHERE old_date IS NOT NULL),
o AS (SELECT d.effect_date, clnt_id, offr_id, st, amt FROM s JOIN d ON s.effect_date = d.old_date)
SELECT COALESCE(n.effect_date, o.effect_date) AS effect_date, COALESCE(n.clnt_id, o.clnt_id) AS clnt_id, COALESCE(n.offr_id, o.offr_id) AS offr_id,
  CASE WHEN o.clnt_id IS NULL THEN 'added' WHEN n.clnt_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.st AS old_status, n.st AS new_status, o.amt AS old_amount, n.amt AS new_amount
FROM n FULL JOIN o ON n.effect_date = o.effect_date AND n.clnt_id = o.clnt_id AND n.offr_id = o.offr_id
WHERE n.clnt_id IS NULL OR o.clnt_id IS NULL OR n.st IS DISTINCT FROM o.st OR n.amt IS DISTINCT FROM o.amt
