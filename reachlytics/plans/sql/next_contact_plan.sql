-- Clients with room below their top channel's best frequency, and their highest active offer.
WITH profile AS (
{{client_profile}}
),
best AS (
{{best_frequency}}
),
lim AS (SELECT channel, MIN(optimal_contacts_per_30d) AS n FROM best GROUP BY 1),
offers AS (
  SELECT clnt_id, offr_id, offr_amt FROM offer_snapshots
  WHERE effect_date = (SELECT MAX(effect_date) FROM offer_snapshots WHERE effect_date <= DATE '2025-08-31')
    AND offr_id IS NOT NULL AND upper(offr_sts) = 'ACTIVE'
  QUALIFY row_number() OVER (PARTITION BY clnt_id ORDER BY offr_amt DESC NULLS LAST, offr_id) = 1
)
SELECT client_id, lim.channel, contacts_30d, n - contacts_30d + 1 AS contacts_left, offr_id, offr_amt
FROM profile JOIN lim ON lim.channel = top_channel JOIN offers ON clnt_id = client_id WHERE contacts_30d <= n
