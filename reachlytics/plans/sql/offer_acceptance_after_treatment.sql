-- Acceptance on the next loaded day of offers active on a day, by days since the pair's latest treatment.
WITH d AS (SELECT effect_date, LEAD(effect_date) OVER (ORDER BY effect_date) AS next_date FROM (SELECT DISTINCT effect_date FROM offer_snapshots)),
s AS (
  SELECT effect_date, clnt_id, offr_id, upper(trim(offr_sts)) AS st
  FROM offer_snapshots WHERE clnt_id IS NOT NULL AND offr_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY effect_date, clnt_id, offr_id
    ORDER BY last_updt_ts DESC, st DESC NULLS LAST, offr_amt DESC NULLS LAST) = 1
),
c AS (
  SELECT a.clnt_id, a.offr_id, a.effect_date, COALESCE(b.st = 'ACCEPTED', FALSE) AS accepted
  FROM s a JOIN d USING (effect_date) JOIN s b ON b.effect_date = d.next_date AND b.clnt_id = a.clnt_id AND b.offr_id = a.offr_id
  WHERE a.st = 'ACTIVE'
),
g AS (
  SELECT c.clnt_id, c.offr_id, c.effect_date, c.accepted, MAX(CAST(trtmnt_ts AS DATE)) AS shown
  FROM c LEFT JOIN offer_treatments t ON t.clnt_id = c.clnt_id AND t.offr_id = c.offr_id AND CAST(trtmnt_ts AS DATE) <= c.effect_date
  GROUP BY 1, 2, 3, 4
)
SELECT CAST(effect_date - shown AS INTEGER) AS days_since_treatment, COUNT(*) AS chances, COUNT(*) FILTER (accepted) AS accepted,
  round(100.0 * COUNT(*) FILTER (accepted) / COUNT(*) + 1e-9, 2) AS acceptance_rate
FROM g GROUP BY 1
