-- Per offer: treatments, deliveries, outcomes and the revenue shared among the treatments a contact delivered.
WITH log AS (
{{clean_deployments}}
),
t AS (SELECT trtmnt_id, arg_min(row(clnt_id, offr_id), effect_date) AS r FROM offer_treatments GROUP BY 1),
l AS (SELECT trtmnt_id, arg_max(row(tactic_id), linked_at) AS r FROM treatment_contacts GROUP BY 1),
c AS (SELECT row_number() OVER () AS contact, * FROM log),
m AS (
  SELECT t.trtmnt_id, c.contact, c.response_flag, c.conversion_flag,
    COALESCE(c.revenue, 0) / COUNT(*) OVER (PARTITION BY c.contact) AS share
  FROM t JOIN l USING (trtmnt_id) JOIN c ON c.tactic_id = l.r[1] AND c.client_id = t.r[1]
),
d AS (SELECT trtmnt_id, MAX(CAST(response_flag = 1 AS INT)) AS responded, MAX(CAST(conversion_flag = 1 AS INT)) AS converted,
        SUM(share) AS revenue FROM m GROUP BY 1)
SELECT t.r[2] AS offr_id, CAST(COUNT(*) AS BIGINT) AS treatments, CAST(COUNT(d.trtmnt_id) AS BIGINT) AS delivered,
  CAST(COALESCE(SUM(responded), 0) AS BIGINT) AS responded, CAST(COALESCE(SUM(converted), 0) AS BIGINT) AS converted,
  round((100.0 * COALESCE(SUM(responded), 0) / NULLIF(COUNT(d.trtmnt_id), 0)) + sign(100.0 * COALESCE(SUM(responded), 0) / NULLIF(COUNT(d.trtmnt_id), 0)) * 1e-9, 2) AS response_rate,
  COALESCE(SUM(revenue), 0) AS revenue
FROM t LEFT JOIN d USING (trtmnt_id) GROUP BY 1
