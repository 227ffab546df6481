-- One dated partition of the snapshot table tagged with its date as text.
SELECT *, '2025-08-20' AS partition_date FROM offer_snapshots WHERE effect_date = DATE '2025-08-20'
