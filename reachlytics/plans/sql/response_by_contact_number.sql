-- Outcomes by position in the client's timeline.
WITH f AS (
{{contact_frequency}}
)
SELECT contact_number, CAST(COUNT(*) AS BIGINT) AS contacts,
  round((100.0 * AVG(response_flag)) + sign(100.0 * AVG(response_flag)) * 1e-9, 2) AS response_rate,
  round((100.0 * AVG(conversion_flag)) + sign(100.0 * AVG(conversion_flag)) * 1e-9, 2) AS conversion_rate,
  round((AVG(revenue)) + sign(AVG(revenue)) * 1e-9, 2) AS avg_revenue
FROM f WHERE client_id IS NOT NULL GROUP BY 1
