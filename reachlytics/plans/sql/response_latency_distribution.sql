-- Distribution of days from contact to response per channel, with cumulative shares.
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31'),
g AS (SELECT channel, CAST(datediff('day', deployment_date, response_date) AS INTEGER) AS days, COUNT(*) AS n
      FROM p WHERE response_flag = 1 AND response_date IS NOT NULL GROUP BY 1, 2)
SELECT channel, days, CAST(n AS BIGINT) AS responses,
  SUM(n) OVER (PARTITION BY channel ORDER BY days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / SUM(n) OVER (PARTITION BY channel) AS cumulative_share
FROM g
