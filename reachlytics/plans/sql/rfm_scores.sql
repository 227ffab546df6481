-- Recency, frequency and monetary quintile scores by rank among all clients.
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31'),
c AS (SELECT client_id, CAST(datediff('day', MAX(deployment_date), DATE '2025-08-31') AS INTEGER) AS recency_days,
        CAST(COUNT(*) AS BIGINT) AS frequency, CAST(COALESCE(SUM(revenue), 0) AS DOUBLE) AS monetary FROM p WHERE client_id IS NOT NULL GROUP BY 1),
q AS (SELECT *, COUNT(*) OVER () AS n,
        RANK() OVER (ORDER BY recency_days) - 1 AS lr, RANK() OVER (ORDER BY frequency) - 1 AS lf, RANK() OVER (ORDER BY monetary) - 1 AS lm FROM c)
SELECT client_id, recency_days, frequency, monetary,
  CAST(6 - (1 + floor(5 * lr / n)) AS INTEGER) AS r_score, CAST(1 + floor(5 * lf / n) AS INTEGER) AS f_score, CAST(1 + floor(5 * lm / n) AS INTEGER) AS m_score,
  CAST(CAST(6 - (1 + floor(5 * lr / n)) AS INTEGER) AS VARCHAR) || CAST(CAST(1 + floor(5 * lf / n) AS INTEGER) AS VARCHAR) || CAST(CAST(1 + floor(5 * lm / n) AS INTEGER) AS VARCHAR) AS rfm_code
FROM q
