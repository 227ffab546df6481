-- Per treatment channel: treatments followed by a logged response within 14 days.
WITH t AS (
  SELECT trtmnt_id, clnt_id, chnl, CAST(trtmnt_ts AS DATE) AS d FROM offer_treatments
  QUALIFY ROW_NUMBER() OVER (PARTITION BY trtmnt_id ORDER BY effect_date) = 1
),
f AS (
  SELECT t.*, EXISTS (SELECT 1 FROM deployments r WHERE r.client_id = t.clnt_id AND r.response_flag = 1
                      AND r.response_date BETWEEN t.d AND t.d + 14) AS followed
  FROM t WHERE clnt_id IS NOT NULL
)
SELECT chnl, CAST(COUNT(*) AS BIGINT) AS treatments, CAST(COUNT(DISTINCT clnt_id) AS BIGINT) AS treated_clients,
  CAST(COUNT(*) FILTER (WHERE followed) AS BIGINT) AS followed, round((100.0 * COUNT(*) FILTER (WHERE followed) / COUNT(*)) + sign(100.0 * COUNT(*) FILTER (WHERE followed) / COUNT(*)) * 1e-9, 2) AS follow_rate
FROM f GROUP BY 1
