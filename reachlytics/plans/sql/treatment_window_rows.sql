-- Treatments loaded from 2025-08-10 to 2025-08-20, each treatment once at its earliest load day.
WITH w AS (SELECT DISTINCT * FROM offer_treatments WHERE effect_date BETWEEN DATE '2025-08-10' AND DATE '2025-08-20')
SELECT trtmnt_id, clnt_id, offr_id, chnl, trtmnt_ts, effect_date FROM w
QUALIFY ROW_NUMBER() OVER (PARTITION BY trtmnt_id ORDER BY effect_date) = 1
