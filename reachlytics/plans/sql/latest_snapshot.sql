-- The latest loaded partition of the snapshot table on or before 2025-08-31.
SELECT * FROM offer_snapshots WHERE effect_date = (SELECT MAX(effect_date) FROM offer_snapshots WHERE effect_date <= DATE '2025-08-31')
