-- Clients grouped by the exact set of channels that reached them.
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31'),
c AS (SELECT client_id, COALESCE(array_to_string(list_sort(list_distinct(list(channel))), '+'), '') AS channel_set,
        COUNT(*) AS n, SUM(conversion_flag) AS conv FROM p WHERE client_id IS NOT NULL GROUP BY 1)
SELECT channel_set, CAST(COUNT(*) AS BIGINT) AS clients, CAST(SUM(n) AS BIGINT) AS contacts, CAST(SUM(conv) AS BIGINT) AS conversions
FROM c GROUP BY 1
