-- Contacts and outcome rates per channel and weekday of contact (1 = Sunday).
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31')
SELECT channel, CAST(dayofweek(deployment_date) + 1 AS INTEGER) AS weekday, CAST(COUNT(*) AS BIGINT) AS contacts,
  round((100.0 * AVG(response_flag)) + sign(100.0 * AVG(response_flag)) * 1e-9, 2) AS response_rate,
  round((100.0 * AVG(conversion_flag)) + sign(100.0 * AVG(conversion_flag)) * 1e-9, 2) AS conversion_rate
FROM p GROUP BY 1, 2
