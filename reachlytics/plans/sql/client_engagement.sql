-- Per-client engagement with the capped score from the rounded rates.
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31'),
g AS (
  SELECT client_id,
    CAST(COUNT(*) AS BIGINT) AS total_contacts,
    CAST(SUM(response_flag) AS BIGINT) AS total_responses,
    CAST(SUM(conversion_flag) AS BIGINT) AS total_conversions,
    SUM(revenue) AS total_revenue,
    MIN(deployment_date) AS first_contact_date,
    MAX(deployment_date) AS last_contact_date
  FROM p GROUP BY client_id
),
e AS (
  SELECT *,
    round((100.0 * total_responses / total_contacts) + sign(100.0 * total_responses / total_contacts) * 1e-9, 2) AS response_rate,
    round((100.0 * total_conversions / total_contacts) + sign(100.0 * total_conversions / total_contacts) * 1e-9, 2) AS conversion_rate,
    round((total_revenue / total_contacts) + sign(total_revenue / total_contacts) * 1e-9, 2) AS revenue_per_contact,
    CAST(datediff('day', last_contact_date, DATE '2025-08-31') AS INTEGER) AS days_since_last_contact,
    CAST(datediff('day', first_contact_date, last_contact_date) AS INTEGER) AS customer_lifetime_days
  FROM g
)
SELECT client_id, total_contacts, total_responses, total_conversions, total_revenue, first_contact_date, last_contact_date,
  response_rate, conversion_rate, revenue_per_contact, days_since_last_contact, customer_lifetime_days,
  CAST(CASE WHEN response_rate IS NULL OR conversion_rate IS NULL OR revenue_per_contact IS NULL THEN NULL ELSE round(0.3 * CAST(response_rate AS DECIMAL(20,2)) + 0.5 * CAST(conversion_rate AS DECIMAL(20,2)) + 20 * least(CAST(revenue_per_contact AS DECIMAL(20,2)) * 0.01, 1), 2) END AS DOUBLE) AS engagement_score
FROM e
