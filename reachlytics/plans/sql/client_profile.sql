-- Each client's segment, recent contacts, best-answered channel, active offers and recent treatments.
WITH s AS (
{{client_segments}}
),
p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31'),
o AS (SELECT * FROM offer_snapshots WHERE effect_date = (SELECT MAX(effect_date) FROM offer_snapshots WHERE effect_date <= DATE '2025-08-31')),
t AS (SELECT * FROM offer_treatments WHERE CAST(trtmnt_ts AS DATE) BETWEEN DATE '2025-08-01' AND DATE '2025-08-31'),
ids AS (SELECT client_id FROM s UNION SELECT clnt_id FROM o UNION SELECT clnt_id FROM t),
a AS (SELECT client_id, upper(trim(channel)) AS ch, COUNT(*) AS n FROM p WHERE response_flag = 1 AND channel IS NOT NULL GROUP BY 1, 2),
top AS (SELECT client_id, ch FROM a QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY n DESC, ch) = 1)
SELECT ids.client_id, s.client_segment, s.engagement_score, s.total_contacts, s.last_contact_date,
  COALESCE((SELECT COUNT(*) FROM p WHERE p.client_id = ids.client_id AND deployment_date >= DATE '2025-08-01'), 0) AS contacts_30d,
  top.ch AS top_channel,
  COALESCE((SELECT COUNT(DISTINCT offr_id) FROM o WHERE o.clnt_id = ids.client_id AND upper(offr_sts) = 'ACTIVE'), 0) AS active_offers,
  COALESCE((SELECT COUNT(DISTINCT trtmnt_id) FROM t WHERE t.clnt_id = ids.client_id), 0) AS treatments_30d
FROM ids LEFT JOIN s ON s.client_id = ids.client_id LEFT JOIN top ON top.client_id = ids.client_id
WHERE ids.client_id IS NOT NULL
