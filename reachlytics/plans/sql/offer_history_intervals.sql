-- Presence intervals of client-offer pairs over loaded days.
WITH days AS (SELECT effect_date, ROW_NUMBER() OVER (ORDER BY effect_date) AS i FROM (SELECT DISTINCT effect_date FROM offer_snapshots)),
p AS (SELECT DISTINCT clnt_id, offr_id, effect_date FROM offer_snapshots WHERE clnt_id IS NOT NULL AND offr_id IS NOT NULL),
g AS (SELECT p.*, days.i - ROW_NUMBER() OVER (PARTITION BY clnt_id, offr_id ORDER BY p.effect_date) AS island FROM p JOIN days USING (effect_date))
SELECT clnt_id, offr_id, MIN(effect_date) AS valid_from, MAX(effect_date) AS valid_to, CAST(COUNT(*) AS BIGINT) AS days_present
FROM g GROUP BY clnt_id, offr_id, island
